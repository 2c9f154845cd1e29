"""Stored daily device sets: exact counts over any range of dates, however the days were added."""

import datetime as dt
import random

from helpers import duck, rows, same_rows
from shopstream.plans import engagement
from shopstream.sources import devicesets


def day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def test_counts_over_ranges(spark, tmp_path):
    draw = random.Random(2)
    active = [(day(draw.choice([0, 1, 2, 6, 9, 31, 60])), f"device {int(draw.paretovariate(1))}") for _ in range(3_000)]
    root = str(tmp_path)
    parts = [active[:1_500], active[1_000:], [(None, "x"), (day(0), None)]]  # overlapping runs, and rows that don't count
    for part in parts:
        devicesets.add_devices(spark, spark.createDataFrame(part, "log_date date, mid string"), root)
    stored = spark.read.parquet(f"{root}/devices")
    assert stored.count() == stored.select("bucket", "number").distinct().count() == len({m for _, m in active})

    def count(first, last):
        return len({m for d, m in active if first <= d <= last})

    days = devicesets.read_days(spark, root)
    for first, last in ((day(0), day(0)), (day(1), day(9)), (day(0), day(99)), (day(3), day(5))):
        assert devicesets.devices_between(days, first, last).first()[0] == count(first, last)
    found = {r["log_date"]: (r["devices_1"], r["devices_7"], r["devices_30"]) for r in rows(devicesets.devices_of_last_days(days))}
    assert found == {d: tuple(count(d - dt.timedelta(days=n - 1), d) for n in (1, 7, 30)) for d, _ in active}
    assert devicesets.devices_of_last_days(days.limit(0)).count() == 0


def test_active_devices_of_the_logs(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    problem = same_rows(engagement.active_devices(spark, tables).toPandas(), duck(tables).execute(engagement.ACTIVE_DEVICES_SQL).fetchdf())
    assert problem is None, problem
