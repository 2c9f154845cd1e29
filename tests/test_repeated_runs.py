"""Jobs that run again and again over the same folders, and values that must not end them."""

import datetime as dt
import json

from pyspark.sql import functions as F

from helpers import rows
from shopstream.functions import forms
from shopstream.functions import jsontext as J
from shopstream.operators import engagement, intake, launches, reports, synthetic
from shopstream.plans import changes
from shopstream.plans.activity import build_daily_dau
from shopstream.plans.intake import read_quarantine, run_intake
from shopstream.sources import topics
from shopstream.sources.tables import CAPTURED_REQUESTS_SCHEMA, CHANGE_MESSAGES_SCHEMA, LOG_RECORDS_SCHEMA
from shopstream.streaming import common, dau_stream

MARCH_15 = 1584230400000


def launch_records(spark, values, first=0):
    data = [("app_startup", 0, first + i, dt.datetime(2020, 3, 15, 12), v if isinstance(v, str) else json.dumps(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(data, LOG_RECORDS_SCHEMA)


def test_intake_runs_publish_each_log_once(spark, tmp_path):
    out = str(tmp_path)

    def requests(*ids):
        return spark.createDataFrame([(i, MARCH_15, f'log={{"n":{i}}}' if i % 2 else "x=1") for i in ids], CAPTURED_REQUESTS_SCHEMA)

    assert run_intake(spark, requests(1, 2, 3), out, 0).count() == 2
    for _ in range(2):
        assert {r["request_id"] for r in rows(run_intake(spark, requests(4, 5), out, 1))} == {5}
        published = [json.loads(r["value"])["n"] for r in rows(topics.read_topic_folders(spark, f"{out}/topics"))]
        assert sorted(published) == [1, 3, 5]
        assert sorted(r["request_id"] for r in rows(read_quarantine(spark, out))) == [2, 4]


def order_messages(spark, *changes_):
    """Made-up change feed: one message per (op, before, after) with images as dictionaries."""
    def image(fields):
        return [{"name": k, "value": v} for k, v in (fields or {}).items()]

    data = []
    for i, (op, before, after) in enumerate(changes_):
        payload = json.dumps({"op": op, "rows": [{"before": image(before), "after": image(after)}]})
        data.append((i, dt.datetime(2020, 3, 15), [("ROWDATA", "shopdb", "order_info", i, payload)]))
    return spark.createDataFrame(data, CHANGE_MESSAGES_SCHEMA)


def test_order_runs_publish_each_record_once(spark, tmp_path):
    out = str(tmp_path)
    feed = changes.changes.change_entries(order_messages(spark, ("INSERT", None, {"id": "1"}), ("INSERT", None, {"id": "2"})))
    for run, message in ((0, 0), (1, 1), (1, 1)):
        records, rejected = changes.extract_order_inserts(feed.where(F.col("message_id") == message))
        assert changes.write_order_outputs(spark, records, rejected, out, run).count() == 1
    assert topics.read_topic_folders(spark, f"{out}/topics").count() == 2


def test_times_outside_the_calendar_end_no_job(spark, tmp_path):
    values = [{"mid": "a", "ts": MARCH_15}, {"mid": "us", "ts": MARCH_15 * 1000}, {"mid": "ns", "ts": MARCH_15 * 10 ** 6},
              {"mid": "low", "ts": -2 ** 63}, {"mid": "high", "ts": 2 ** 63 - 1}]
    records = launch_records(spark, values)
    assert launches.parse_startup_logs(records).count() == 5
    assert [r["log_date"] for r in rows(launches.derive_date_hour(records).orderBy("bus_offset"))] == [dt.date(2020, 3, 15)] + [None] * 4
    assert launches.valid_launches(records, "Asia/Shanghai").where("log_date IS NOT NULL").count() == 1
    table = build_daily_dau(spark, records, *(str(tmp_path / n) for n in ("seen", "dau", "rejects")))
    assert [r["mid"] for r in rows(table)] == ["a"]
    assert spark.read.parquet(str(tmp_path / "rejects")).where("reason = 'no_date'").count() == 4

    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    records.coalesce(1).write.parquet(landing)
    stream = common.file_stream(spark, landing, LOG_RECORDS_SCHEMA)
    none_seen = spark.createDataFrame([], "set_key string, member string")
    common.run_to_end(dau_stream.start_first_launch_stream(spark, stream, none_seen, root, common.DRAIN))
    assert [r["mid"] for r in rows(dau_stream.read_stream_dau(spark, root))] == ["a"]
    assert [(r["log_hour"], r["dau"]) for r in rows(dau_stream.read_hourly_totals(spark, root))] == [("00", 1)]


def test_streams_without_launches_have_empty_results(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    launch_records(spark, ["no json"]).write.parquet(landing)
    seen = spark.createDataFrame([("dau:2020-03-15", "a")], "set_key string, member string")
    layout = dau_stream.DauStreamLayout(root)
    common.write_batch(seen.limit(0).select("member", "set_key"), layout.seen, dau_stream.IMPORT_BATCH, ["set_key"])  # cut short
    stream = common.file_stream(spark, landing, LOG_RECORDS_SCHEMA)
    common.run_to_end(dau_stream.start_first_launch_stream(spark, stream, seen, root, common.DRAIN))
    assert dau_stream.read_stream_dau(spark, root).count() == dau_stream.read_daily_totals(spark, root).count() == 0
    assert dau_stream.read_seen(spark, root).count() == 1


def test_exactly_one_json_object(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,2]}} \n', "{}", '{"a":"}{"}']
    bad = ['{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1} x', '{"a":1}]', "[1]", "1", "", None, '{"a":1', '{"a":1}}']
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "id int, text string")
    parsed = J.with_parsed_object(texts, "text", "o").where("o IS NOT NULL")
    assert sorted(r["id"] for r in parsed.select("id").collect()) == list(range(len(good)))


def test_undecodable_text_beside_a_replacement_character(spark):
    raw = ["%EF%BF%BD", "%EF%BF%BD%ff", "%ff", "a+b", "%zz"]
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(raw)], "id int, t string")
    found = texts.select("id", forms.percent_decode(F.col("t")).alias("d")).orderBy("id").collect()
    assert [r["d"] for r in found] == ["�", None, None, "a b", None]


def test_long_integers_keep_their_digits(spark):
    number = "12345678901234567890" * 3
    request = spark.createDataFrame([(1, 7, f'log={{"n":{number},"s":"x"}}')], CAPTURED_REQUESTS_SCHEMA)
    assert json.loads(rows(intake.stamped_logs(request))[0]["value"]) == {"n": int(number), "s": "x", "ts": 7}


def test_report_dates_are_written_in_one_way():
    for text in ("2025-W45-3", "20251105", "2025-11-5", "2025-02-30"):
        try:
            reports.parse_report_date(text)
        except ValueError:
            continue
        raise AssertionError(text)


def test_weights_of_any_size(spark):
    weights = spark.createDataFrame([("g", "a", 2_000_000_000), ("g", "b", 1_000_000_000), ("g", "c", 1)],
                                    "group_name string, option_value string, weight int")
    share = {r["option_value"]: r["share"] for r in rows(synthetic.assign_weighted_category(spark, weights, 20_000))}
    assert abs(share["a"] - 2 / 3) < 0.02 and share["c"] < 0.01


def test_sessions_retention_and_product_actions(spark):
    def event(mid, ts, **more):
        return ("app_event", 0, ts % 10 ** 6, dt.datetime(2020, 3, 15), json.dumps({"mid": mid, "ts": ts, **more}))

    day = 86_400_000
    launches_ = [{"mid": "a", "ts": MARCH_15 + 10}, {"mid": "a", "ts": MARCH_15 + 2 * day}, {"mid": "b", "ts": MARCH_15 + day}]
    events = [event("a", MARCH_15), event("a", MARCH_15 + 10), event("a", MARCH_15 + day, evid="buy", itemid=3),
              event("a", MARCH_15 + day, evid="buy", itemid=3), event("b", MARCH_15 + day + 1, evid="buy", itemid=3)]
    records = launch_records(spark, launches_).unionByName(spark.createDataFrame(events, LOG_RECORDS_SCHEMA))
    valid = launches.valid_launches(records)
    assigned = engagement.assign_sessions(valid, records)
    assert assigned.where("start_ts IS NULL").count() == 1
    found = {(r["mid"], r["start_ts"] - MARCH_15, r["end_ts"] - MARCH_15, r["events"]) for r in rows(engagement.device_sessions(assigned))}
    assert found == {("a", 10, day, 2), ("a", 2 * day, 2 * day, 0), ("b", day, day + 1, 1)}
    seen = spark.createDataFrame([("dau:2020-03-14", "b"), ("other", "a")], "set_key string, member string")
    kept = {(r["cohort_date"].day, r["days_after"], r["devices"]) for r in rows(engagement.device_retention(valid, seen))}
    assert kept == {(14, 0, 1), (14, 2, 1), (15, 0, 1), (15, 2, 1)}
    assert [(r["log_date"].day, r["itemid"], r["events"], r["devices"]) for r in rows(engagement.product_actions_by_date(records))] \
        == [(16, 3, 2, 2)]
