"""Streaming first launch on five micro-batches across midnight, restart and replay."""

import datetime as dt
import json
import time

from helpers import rows
from shopstream.operators import reports
from shopstream.sources.tables import LOG_RECORDS_SCHEMA
from shopstream.streaming import common, dau_stream

DAY15 = 1584230400000  # 2020-03-15 00:00:00 UTC


def at(day, clock):
    h, m, s = (int(x) for x in clock.split(":"))
    return DAY15 + (day - 15) * 86400000 + ((h * 60 + m) * 60 + s) * 1000


# (device, day, time) in arrival order, and the wall-clock day of each batch.
BATCHES = [
    (15, [("a", 15, "10:00:02"), ("a", 15, "10:00:00"), ("b", 15, "10:00:01")]),
    (15, [("a", 15, "11:00:00"), ("c", 15, "11:00:01"), ("b", 15, "09:00:00")]),
    (16, [("d", 15, "23:59:59"), ("d", 16, "00:00:01"), ("a", 16, "00:00:00")]),
    (16, [("c", 15, "23:59:58"), ("a", 16, "00:00:04"), ("e", 16, "00:00:03")]),
    (16, [("e", 15, "23:59:57")]),
]
EXPECTED = {("a", 15, "10:00:00"), ("b", 15, "10:00:01"), ("c", 15, "11:00:01"), ("d", 15, "23:59:59"),
            ("d", 16, "00:00:01"), ("a", 16, "00:00:00"), ("e", 16, "00:00:03"), ("e", 15, "23:59:57")}
COUNTS = [(0, 3, 3, 2), (1, 3, 1, 1), (2, 3, 3, 3), (3, 3, 1, 1), (4, 1, 1, 1)]


def land_batches(spark, landing, batches, start=0):
    offset = start * 10
    for clock_day, launches in batches:
        data = []
        for mid, day, clock in launches:
            value = json.dumps({"type": "startup", "mid": mid, "ts": at(day, clock)})
            data.append(("app_startup", 0, offset, dt.datetime(2020, 3, clock_day, 12), value))
            offset += 1
        spark.createDataFrame(data, LOG_RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)


def keys(df):
    out = set()
    for r in rows(df):
        day = (r["log_date"] - dt.date(2020, 3, 15)).days + 15
        clock = time.strftime("%H:%M:%S", time.gmtime((r["ts"] % 86400000) // 1000))
        out.add((r["mid"], day, clock))
    return out


def empty_seen(spark):
    return spark.createDataFrame([], "set_key string, member string")


def drain(spark, landing, root):
    stream = common.file_stream(spark, landing, LOG_RECORDS_SCHEMA)
    common.run_to_end(dau_stream.start_first_launch_stream(spark, stream, empty_seen(spark), root, common.DRAIN))


def test_five_batches_across_midnight(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    land_batches(spark, landing, BATCHES)
    drain(spark, landing, root)
    dau = dau_stream.read_stream_dau(spark, root)
    assert keys(dau) == EXPECTED
    counts = sorted(tuple(r.values()) for r in rows(dau_stream.read_stage_counts(spark, root)))
    assert counts == COUNTS
    totals = {r["log_date"].day: r["dau"] for r in rows(dau_stream.read_daily_totals(spark, root))}
    assert totals == {15: 5, 16: 3}
    hours = rows(reports.dau_hour_map(dau, "2020-03-15"))[0]["hours"]
    assert hours == {"10": 2, "11": 1, "23": 2}
    assert rows(reports.dau_hour_map(dau, "2020-03-16"))[0]["hours"] == {"00": 3}
    assert rows(reports.dau_hour_map(dau, "2020-03-14"))[0]["hours"] == {}
    seen = {(r["set_key"], r["member"]) for r in rows(dau_stream.read_seen(spark, root))}
    assert seen == {(f"dau:2020-03-{d}", m) for m, d, _ in EXPECTED}


def test_restart_resumes_without_loss_or_repeats(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    land_batches(spark, landing, BATCHES[:3])
    drain(spark, landing, root)
    land_batches(spark, landing, BATCHES[3:], start=3)
    drain(spark, landing, root)
    dau = dau_stream.read_stream_dau(spark, root)
    assert keys(dau) == EXPECTED and dau.count() == len(EXPECTED)


def test_replayed_batch_leaves_table_unchanged(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    land_batches(spark, landing, BATCHES)
    drain(spark, landing, root)
    before = sorted(map(str, rows(dau_stream.read_stream_dau(spark, root))))
    # Without the mark of its end the last batch counts as cut short, and is done again.
    commits = tmp_path / "stream" / "_checkpoint" / "commits"
    (commits / "4").unlink()
    (commits / ".4.crc").unlink(missing_ok=True)
    drain(spark, landing, root)
    assert (commits / "4").exists()
    assert sorted(map(str, rows(dau_stream.read_stream_dau(spark, root)))) == before
    assert sorted(tuple(r.values()) for r in rows(dau_stream.read_stage_counts(spark, root))) == COUNTS


def test_seen_set_rejects_and_undated_launches(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    land_batches(spark, landing, BATCHES[:1])
    # Made up for this test: a cut-off log, one without a device, and a time in microseconds.
    odd = ['{"type": "startup", "mid": "x"', '{"type": "startup", "ts": 1}', json.dumps({"mid": "m", "ts": at(15, "10:00:00") * 1000}), None]
    spark.createDataFrame([("app_startup", 1, k, None, v) for k, v in enumerate(odd)], LOG_RECORDS_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(landing)
    time.sleep(1.1)
    land_batches(spark, landing, BATCHES[1:2], start=1)
    seen = spark.createDataFrame([("dau:2020-03-15", "a"), ("dau:2020-03-14", "b"), ("other", "c"), ("dau:2020-3-15", "c")],
                                 "set_key string, member string")
    stream = common.file_stream(spark, landing, LOG_RECORDS_SCHEMA)
    common.run_to_end(dau_stream.start_first_launch_stream(spark, stream, seen, root, common.DRAIN))
    assert keys(dau_stream.read_stream_dau(spark, root)) == {("b", 15, "10:00:01"), ("c", 15, "11:00:01")}
    rejects = spark.read.parquet(f"{root}/quarantine").select("bus_partition", "bus_offset", "reason")
    assert {tuple(r.values()) for r in rows(rejects)} == {(1, 0, "bad_json"), (1, 1, "no_mid"), (1, 2, "no_date"), (1, 3, "bad_json")}
    assert sorted(tuple(r.values()) for r in rows(dau_stream.read_stage_counts(spark, root))) == [(0, 3, 1, 1), (1, 1, 0, 0), (2, 3, 1, 1)]
    assert ("dau:2020-03-15", "a") in {tuple(r.values()) for r in rows(dau_stream.read_seen(spark, root))}


def test_whole_input_as_one_batch_equals_batch_dedup(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    land_batches(spark, landing, [(16, [x for _, batch in BATCHES for x in batch])])
    drain(spark, landing, root)
    got = keys(dau_stream.read_stream_dau(spark, root))
    # One batch keeps the true earliest launch per day: b at 09:00:00.
    assert got == (EXPECTED - {("b", 15, "10:00:01")}) | {("b", 15, "09:00:00")}


def test_literal_in_batch_dedup_differences(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    land_batches(spark, landing, BATCHES)
    stream = common.file_stream(spark, landing, LOG_RECORDS_SCHEMA)
    common.run_to_end(dau_stream.start_literal_stream(spark, stream, empty_seen(spark), root, common.DRAIN))
    got = sorted(keys_list for keys_list in (
        (r["mid"], r["log_date"].day) for r in rows(dau_stream.read_stream_dau(spark, root))))
    # d loses day 16, c is emitted twice for day 15, e loses day 15.
    assert got == [("a", 15), ("a", 16), ("b", 15), ("c", 15), ("c", 15), ("d", 15), ("e", 16)]


def test_compaction_between_batches(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    land_batches(spark, landing, BATCHES[:3])
    drain(spark, landing, root)
    assert dau_stream.compact_stream(spark, root, dt.date(2020, 3, 16)) == 1
    land_batches(spark, landing, BATCHES[3:], start=3)
    drain(spark, landing, root)
    dau = dau_stream.read_stream_dau(spark, root)
    assert keys(dau) == EXPECTED and dau.count() == len(EXPECTED)
