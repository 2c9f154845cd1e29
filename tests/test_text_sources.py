"""Text archives and text feeds: rebuilt days, unreadable lines, and small streams shown without files."""

import datetime as dt
import json

from helpers import rows
from shopstream.operators import intake
from shopstream.plans.end_to_end import rebuild_dau_days
from shopstream.sources import archive, textfeed
from shopstream.sources.tables import CAPTURED_REQUESTS_SCHEMA
from shopstream.streaming import common, orders_stream

MARCH_15 = 1584230400000
DAY_MS = 86_400_000


def test_rebuilt_days_replace_only_themselves(spark, tmp_path):
    roots = [str(tmp_path / n) for n in ("archive", "dau", "rejects")]

    def archived(*logs):
        lines = [(dt.date(2020, 3, 15) + dt.timedelta(days=d), log if isinstance(log, str) else json.dumps(log | {"ts": MARCH_15 + d * DAY_MS + at}))
                 for d, at, log in logs]
        archive.write_daily_archive(spark.createDataFrame(lines, "log_date date, value string"), roots[0])

    def stored(days=None):
        return sorted((r["log_date"].day, r["mid"], r["ts"] % DAY_MS) for r in rows(rebuild_dau_days(spark, *roots, days)))

    launch = {"type": "startup", "mid": "a"}
    archived((0, 9, launch), (0, 5, launch), (0, 7, {"type": "Startup", "mid": "b"}), (1, 3, launch), (1, 0, '{"cut'), (1, 4, {"type": "startup"}))
    assert stored() == stored() == [(15, "a", 5), (16, "a", 3)]
    assert {(r["value"], r["reason"]) for r in rows(spark.read.parquet(roots[2]))} >= {('{"cut', "bad_json")}
    archived((0, 1, launch | {"mid": "c"}), (1, 1, launch | {"mid": "c"}))
    assert stored(["2020-03-16"]) == [(15, "a", 5), (16, "c", 1)]


def test_long_integers_beside_a_client_time(spark):
    digits = "9" * 60
    log = f'{{"n": {digits}, "ts": 5, "text": "a\\"b 1", "in": {{"ts": [1, {digits}]}}, "none": null, "half": 0.50}}'
    requests = spark.createDataFrame([(1, MARCH_15, "log=" + log)], CAPTURED_REQUESTS_SCHEMA)
    value = intake.stamped_logs(requests).first()["value"]
    assert json.loads(value) == json.loads(log) | {"ts": MARCH_15}
    assert value.count('"ts"') == 2  # its own and the inner one


def test_text_feed_goes_on_after_a_cut_line(spark, tmp_path):
    # A made-up feed with a line that was cut off and one that is no envelope.
    def envelope(k):
        payload = json.dumps({"op": "INSERT", "rows": [{"after": [{"name": "id", "value": str(k)}]}]})
        entry = {"entry_type": "ROWDATA", "schema_name": "shopdb", "table_name": "order_info", "execute_ms": k, "payload": payload}
        return json.dumps({"message_id": k, "fetched_at": "2020-03-15T00:00:00Z", "entries": [entry]})

    feed, landed, out = (str(tmp_path / n) for n in ("feed", "landed", "out"))
    for lines in ([envelope(1), envelope(2)[:60], "", "[]"], [envelope(3), '{"message_id": 4}']):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(feed)
        common.run_to_end(textfeed.start_text_feed(spark, feed, landed, common.DRAIN))
        common.run_to_end(orders_stream.start_orders_stream(spark, textfeed.stream_messages(spark, landed), out, common.DRAIN))
    assert sorted(r["order_id"] for r in rows(orders_stream.read_orders(spark, out))) == ["1", "3"]
    assert sorted(r["line"] for r in rows(textfeed.read_unreadable(spark, landed))) == sorted([envelope(2)[:60], "[]", '{"message_id": 4}'])


def test_small_streams_can_be_shown(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "in"))
    stream = common.file_stream(spark, str(tmp_path / "in"), "id bigint", 10)
    common.run_to_end(common.preview(stream, "shown_ids", trigger=common.DRAIN))
    assert spark.table("shown_ids").count() == 3
    console = common.preview(stream.groupBy().count(), mode="complete", trigger=common.DRAIN)
    common.run_to_end(console)
    assert console.lastProgress["numInputRows"] == 3
