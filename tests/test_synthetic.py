"""Synthetic logs: exact laws, brute-force running sums and partition independence."""

import json

import pandas as pd
from pyspark.sql import functions as F

from helpers import rows
from shopstream.operators import synthetic

WEIGHTS = [("os", "ios", 3), ("os", "android", 7), ("area", "north", 1), ("area", "south", 3),
           ("vs", "1.0", 1), ("vs", "2.0", 1), ("ch", "web", 2), ("ch", "store", 2), ("ch", "ads", 1),
           ("evid", "view", 4), ("evid", "cart", 1), ("quit", "true", 20), ("quit", "false", 80),
           ("os", "ios", 3)]  # a repeated copy counts once


def inputs(spark, n=20_000):
    runs = spark.createDataFrame([(1, "app", "2025-12-01", "2025-12-08", n, 7), (2, "lite", "2026-01-05", "2026-01-06", 1500, 99)],
                                 "run_id bigint, app_id string, start_date string, end_date string, startup_num bigint, random_key bigint")
    weights = spark.createDataFrame(WEIGHTS, "group_name string, option_value string, weight int")
    return runs, weights


def test_startup_log_laws(spark):
    runs, weights = inputs(spark)
    df = synthetic.generate_startup_logs(spark, runs, weights).select(*synthetic.LAUNCH_COLUMNS).toPandas()
    assert df.groupby("run_id").size().to_dict() == {1: 20_000, 2: 1500}
    assert ((df["ch"] == "appstore") == (df["os"] == "ios")).all()
    assert set(df["ch"]) <= {"appstore", "web", "store", "ads"} and set(df["area"]) <= {"north", "south"}
    ids = df["mid"].str.slice(4).astype(int)
    assert ids.between(1, 100).all() and df["uid"].astype(int).between(1, 100).all()
    share = (df[df.run_id == 1]["os"] == "ios").mean()
    assert abs(share - 0.3) < 0.02


def test_same_rows_at_any_partitioning(spark, monkeypatch):
    runs, weights = inputs(spark, 3000)
    first = sorted(map(tuple, synthetic.generate_startup_logs(spark, runs, weights)
                       .select(*synthetic.LAUNCH_COLUMNS).collect()))
    monkeypatch.setattr(synthetic, "CHUNK_ROWS", 777)
    second = sorted(map(tuple, synthetic.generate_startup_logs(spark, runs.repartition(3), weights)
                        .select(*synthetic.LAUNCH_COLUMNS).collect()))
    assert first == second


def test_blocked_running_sum_matches_cumsum(spark):
    data = [(k, i, (i * 7 + k) % 5) for k in (1, 2) for i in range(1000)]
    df = spark.createDataFrame(data, "k bigint, pos bigint, v bigint")
    got = synthetic.blocked_running_sum(df, "k", "pos", "v", "run", total_out="tot", block=64).toPandas()
    want = pd.DataFrame(data, columns=["k", "pos", "v"]).sort_values(["k", "pos"])
    want["run"] = want.groupby("k")["v"].cumsum()
    got = got.sort_values(["k", "pos"]).reset_index(drop=True)
    assert got["run"].tolist() == want["run"].tolist()
    assert got.groupby("k")["tot"].first().to_dict() == want.groupby("k")["v"].sum().to_dict()


def test_timeline_laws(spark):
    runs, _ = inputs(spark, 100_000)
    df = synthetic.generate_timeline(spark, runs).where(F.col("run_id") == 1).toPandas().sort_values("seq")
    start = 1764547200000  # 2025-12-01 00:00 UTC
    a = (7 * 86_400_000) // 100_000
    assert df["seq"].tolist() == list(range(100_000))
    assert df["ts"].iloc[0] >= start and df["ts"].is_monotonic_increasing
    steps = df["ts"].diff().dropna()
    assert steps.between(0, 2 * a - 1).all()
    assert abs(steps.mean() - a) / a < 0.01


def test_session_events_and_mock_logs(spark):
    runs, weights = inputs(spark)
    launches = synthetic.generate_startup_logs(spark, runs, weights)
    events = synthetic.generate_session_events(launches, weights).toPandas()
    per_launch = events[events.run_id == 1].groupby("launch_seq").size().reindex(range(20_000), fill_value=0)
    assert abs(per_launch.mean() - 4.0) / 4.0 < 0.05  # (1 - q) / q with q = 0.2
    assert set(events["evid"]) <= {"view", "cart"} and events["itemid"].between(0, 49).all()
    logs = synthetic.mock_logs(spark, runs.where("run_id = 2"), weights).toPandas().sort_values("seq")
    values = [json.loads(v) for v in logs["value"]]
    assert logs["seq"].tolist() == list(range(len(logs)))
    assert sum(v["type"] == "startup" for v in values) == 1500
    assert pd.Series([v["ts"] for v in values]).is_monotonic_increasing
    assert values[0]["type"] == "startup"
    for prev, cur in zip(values, values[1:]):
        if cur["type"] == "event":
            assert (cur["mid"], cur["uid"], cur["os"], cur["area"]) == (prev["mid"], prev["uid"], prev["os"], prev["area"])


def test_weighted_category_shares(spark):
    _, weights = inputs(spark)
    got = {(r["group_name"], r["option_value"]): r["share"] for r in rows(synthetic.assign_weighted_category(spark, weights, 100_000))}
    assert abs(got[("os", "ios")] - 0.3) < 0.01 and abs(got[("ch", "ads")] - 0.2) < 0.01
    assert len(got) == 13


def test_mock_pipeline_totals_match_generated_launches(spark, tmp_path):
    from shopstream.plans.synthetic import mock_dau_totals

    runs, weights = inputs(spark, 3000)
    got = {r["log_date"].isoformat(): r["dau"] for r in rows(mock_dau_totals(spark, runs, weights, str(tmp_path)))}
    logs = pd.DataFrame([json.loads(r["value"]) for r in synthetic.mock_logs(spark, runs, weights).collect()])
    launches = logs[logs["type"] == "startup"]
    day = pd.to_datetime(launches["ts"], unit="ms", utc=True).dt.strftime("%Y-%m-%d")
    want = launches.assign(day=day).groupby("day")["mid"].nunique().to_dict()
    assert got == want
