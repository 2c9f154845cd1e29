"""Jobs against DuckDB SQL stating the same results, over the small and the odd tables."""

import pytest

from helpers import duck, same_rows
from shopstream.plans import activity, changes, end_to_end, intake, reports

CASES = {
    "parse_startup_logs": activity, "startup_parse_rejects": activity, "derive_date_hour": activity,
    "parse_event_logs": activity, "daily_first_launch": activity, "daily_first_launch_local_time": activity,
    "filter_by_date": activity, "earliest_per_device": activity, "unseen_by_log_date": activity,
    "unseen_by_snapshot_date": activity, "seen_set_scan": activity, "seen_set_sizes": activity,
    "seen_set_write": activity, "dau_table_write": activity, "dau_table_scan": activity,
    "dau_daily_build": activity, "topic_source": activity,
    "dau_total": reports, "dau_total_all_dates": reports, "dau_by_hour": reports, "dau_by_date_hour": reports,
    "dau_hours_vs_yesterday": reports, "dau_hours_vs_yesterday_all_dates": reports,
    "report_request_dates": reports, "report_request_answers": reports,
    "dau_total_report": reports, "dau_hours_report_json": reports,
    "extract_form_logs": intake, "stamp_receive_time": intake, "route_startup_logs": intake,
    "route_event_logs": intake, "route_logs_by_type": intake, "intake_rejected_requests": intake,
    "daily_log_archive": intake, "topic_sink": intake, "log_intake": intake,
    "change_feed_source": changes, "cdc_subscribe": changes, "cdc_row_entries": changes,
    "cdc_decode_changes": changes, "cdc_rejected_entries": changes, "cdc_order_inserts": changes,
    "cdc_explode_rows": changes, "cdc_after_image": changes, "cdc_after_image_null_as_empty": changes,
    "order_inserts_extract": changes, "dau_rebuild_from_archive": end_to_end,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, data_dir, scale, name):
    module = CASES[name]
    tables = f"{data_dir}/{scale}"
    got = getattr(module, name)(spark, tables).toPandas()
    want = duck(tables).execute(getattr(module, f"{name.upper()}_SQL")).fetchdf()
    problem = same_rows(got, want)
    assert problem is None, problem


def test_approximate_daily_devices_within_two_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = {r["log_date"]: r["dau_approx"] for r in reports.dau_approx_by_date(spark, tables).collect()}
    exact = {r["log_date"]: r["dau"] for r in reports.dau_total_all_dates(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n, (day, got[day], n)
