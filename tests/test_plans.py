"""Physical plans: pruning, pushdown, no Python in batch operators, map-side combine."""

import io
from contextlib import redirect_stdout

from shopstream.operators import reports
from shopstream.plans import activity, changes, intake


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_no_python_in_batch_jobs(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for df in (activity.daily_first_launch(spark, tables), intake.stamp_receive_time(spark, tables),
               changes.cdc_after_image(spark, tables), activity.unseen_by_log_date(spark, tables)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_first_launch_combines_before_the_shuffle(spark, data_dir):
    text = plan(activity.daily_first_launch(spark, f"{data_dir}/sf0.001"))
    assert "partial_min" in text and "Exchange" in text


def test_scan_reads_only_needed_columns_and_pushes_topic(spark, data_dir):
    text = plan(activity.parse_startup_logs(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,app_startup)]" in text
    assert "bus_ts" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_hourly_comparison_is_one_aggregate(spark, data_dir):
    text = plan(reports.dau_hours_vs_yesterday(activity.first_launches(spark, f"{data_dir}/sf0.001"), "2025-11-05"))
    tree = text.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
