"""Launch parsing, rejects, calendar fields and first-launch dedup on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import rows
from shopstream.operators import dedup, launches

DAY15 = 1584230400000  # 2020-03-15 00:00:00 UTC


def records(spark, values):
    data = [("app_startup", 0, i, dt.datetime(2020, 3, 15), v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "topic string, bus_partition int, bus_offset bigint, bus_ts timestamp, value string")


def test_valid_launches_and_reject_reasons(spark):
    values = [
        '{"type":"startup","mid":"a","ts":1}',          # valid
        '{"mid":"","ts":2}',                              # empty mid is a device
        '{"mid":" A ","ts":3,"net":"wifi"}',            # kept exactly, extra field dropped
        '{"mid":3,"ts":4}',                               # mid a number
        '{"mid":null,"ts":5}',                            # mid null
        '{"ts":6}',                                       # mid missing
        '{"mid":"a","ts":"7"}',                           # quoted ts
        '{"mid":"a","ts":8.0}',                           # fractional ts
        '{"mid":"a"}',                                    # ts missing
        '{"type":',                                       # cut off
        '[1]',                                            # not an object
        '',                                               # empty
        None,                                             # null value
        '{"mid":"a","ts":9} trailing',                    # trailing text
        '{"mid":"x","mid":"b","ts":10,"uid":7}',        # repeated key: last wins; uid not a string
    ]
    classified = {r["bus_offset"]: r for r in rows(launches.classify_startup_records(records(spark, values)))}
    reasons = {k: r["reason"] for k, r in classified.items()}
    assert reasons == {0: None, 1: None, 2: None, 3: "no_mid", 4: "no_mid", 5: "no_mid", 6: "no_ts",
                       7: "no_ts", 8: "no_ts", 9: "bad_json", 10: "bad_json", 11: "bad_json",
                       12: "bad_json", 13: "bad_json", 14: None}
    assert classified[2]["mid"] == " A "
    assert classified[14]["mid"] == "b" and classified[14]["uid"] is None
    assert classified[0]["type"] == "startup" and classified[1]["type"] is None


def test_rejects_and_valid_partition_the_startup_topic(spark):
    values = ['{"mid":"a","ts":1}', '{"mid":1,"ts":1}', "nope", None, '{"mid":"b","ts":2}']
    recs = records(spark, values).unionByName(
        records(spark, ['{"mid":"c","ts":3}']).withColumn("topic", F.lit("app_event")))
    valid = {r["bus_offset"] for r in rows(launches.parse_startup_logs(recs))}
    rejected = {r["bus_offset"] for r in rows(launches.startup_rejects(recs))}
    assert valid.isdisjoint(rejected) and valid | rejected == {0, 1, 2, 3, 4}


def test_utc_midnight_boundaries(spark):
    values = [f'{{"mid":"a","ts":{DAY15 - 1}}}', f'{{"mid":"a","ts":{DAY15}}}', f'{{"mid":"a","ts":{DAY15 + 3600000 * 9 + 5}}}']
    got = sorted((r["ts"], r["log_date"], r["log_hour"]) for r in rows(launches.derive_date_hour(records(spark, values))))
    assert got == [(DAY15 - 1, dt.date(2020, 3, 14), "23"), (DAY15, dt.date(2020, 3, 15), "00"),
                   (DAY15 + 3600000 * 9 + 5, dt.date(2020, 3, 15), "09")]


def test_local_zone_dates(spark):
    # 2020-03-15 11:04:56 UTC is 19:04 the same day in Asia/Shanghai; 20:00 UTC is the next day there.
    values = ['{"mid":"a","ts":1584270296468}', f'{{"mid":"b","ts":{DAY15 + 20 * 3600000}}}']
    got = sorted((r["mid"], r["log_date"], r["log_hour"])
                 for r in rows(launches.valid_launches(records(spark, values), "Asia/Shanghai")))
    assert got == [("a", dt.date(2020, 3, 15), "19"), ("b", dt.date(2020, 3, 16), "04")]


def test_first_launch_tie_break_and_repeats(spark):
    values = [
        f'{{"mid":"d","uid":"2","ts":{DAY15 + 5}}}',
        f'{{"mid":"d","uid":"1","ts":{DAY15 + 5}}}',
        f'{{"mid":"d","uid":"1","ts":{DAY15 + 5}}}',   # a repeated record
        f'{{"mid":"d","ts":{DAY15 + 5}}}',             # null uid sorts last
        f'{{"mid":"d","uid":"0","ts":{DAY15 + 6}}}',
        f'{{"mid":"e","ts":{DAY15 + 7}}}',
        f'{{"mid":"e","uid":"9","ts":{DAY15 + 7}}}',
    ]
    for order in (values, list(reversed(values))):
        got = {r["mid"]: r["uid"] for r in rows(dedup.daily_first_launch(launches.valid_launches(records(spark, order))))}
        assert got == {"d": "1", "e": "9"}


def test_daily_versus_device_only_dedup(spark):
    values = [f'{{"mid":"a","ts":{DAY15 - 10}}}', f'{{"mid":"a","ts":{DAY15 + 10}}}']
    valid = launches.valid_launches(records(spark, values))
    assert len(rows(dedup.daily_first_launch(valid))) == 2
    only = rows(dedup.earliest_per_device(valid))
    assert len(only) == 1 and only[0]["log_date"] == dt.date(2020, 3, 14)


def test_unseen_filters(spark):
    values = [f'{{"mid":"a","ts":{DAY15 + 1}}}', f'{{"mid":"A","ts":{DAY15 + 2}}}',
              f'{{"mid":"a","ts":{DAY15 + 86400000}}}', f'{{"mid":"a","ts":{DAY15 + 3}}}']
    valid = launches.valid_launches(records(spark, values))
    seen = spark.createDataFrame([("dau:2020-03-15", "a")], "set_key string, member string")
    by_date = sorted(r["bus_offset"] for r in rows(dedup.unseen_by_log_date(valid, seen)))
    assert by_date == [1, 2]
    snapshot = sorted(r["bus_offset"] for r in rows(dedup.unseen_by_snapshot_date(valid, seen, "2020-03-15")))
    assert snapshot == [1]
