"""The batch DAU build: quarantine, seen-set filtering and reruns."""

from collections import Counter

from helpers import rows
from shopstream.plans import activity
from shopstream.plans.activity import build_daily_dau


def test_daily_runs_count_the_same_devices_as_one_build_and_compact(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    once = {(r["log_date"], r["mid"]) for r in rows(activity.dau_daily_build(spark, tables).select("log_date", "mid"))}
    daily = rows(activity.dau_daily_runs(spark, tables).select("log_date", "mid"))
    assert len(daily) == len(once) and {(r["log_date"], r["mid"]) for r in daily} == once
    days = sorted(rows(activity.compact_dau_table(spark, tables)), key=lambda r: r["log_date"])
    counts = Counter(day for day, _ in once)
    assert {r["log_date"]: r["dau"] for r in days} == counts
    assert all(r["files_after"] == 1 <= r["files_before"] for r in days[:-1]) and days[-1]["files_after"] == days[-1]["files_before"]
    assert sum(r["files_before"] for r in days) > len(days)
