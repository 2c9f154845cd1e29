"""What one task holds or writes doesn't grow with the table."""

import re

from pyspark.sql import functions as F

from shopstream.operators import engagement, launches
from shopstream.sources import replay, tables
from shopstream.streaming import common, dau_stream


def made_up_records(spark, n=600):
    """Launches of ``n`` devices over three days, made up for the test."""
    ts = F.lit(1_762_128_000_000) + F.col("id") % 3 * 86_400_000
    value = F.to_json(F.struct(F.lit("startup").alias("type"), F.col("id").cast("string").alias("mid"),
                               F.col("id").cast("string").alias("uid"), ts.alias("ts")))
    return spark.range(n).select(F.lit("app_startup").alias("topic"), F.lit(0).alias("bus_partition"), F.col("id").alias("bus_offset"),
                                 F.timestamp_millis(ts).alias("bus_ts"), value.alias("value"))


def dealt(df, *columns):
    """Into how many tasks the plan deals rows by ``columns``."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    keys = ", ".join(rf"{c}#\d+L?" for c in columns)
    return {int(n) for n in re.findall(rf"RepartitionByExpression \[{keys}\], (\d+)", plan)}


def stored(spark, tmp_path, monkeypatch):
    made_up_records(spark).write.parquet(f"{tmp_path}/records")
    records = spark.read.parquet(f"{tmp_path}/records")
    monkeypatch.setattr(replay, "TASK_BYTES", replay.stored_bytes(records) // 40, raising=False)
    return records


def test_sessions_are_dealt_by_the_size_of_the_logs(spark, tmp_path, monkeypatch):
    records = stored(spark, tmp_path, monkeypatch)
    found = engagement.assign_sessions(launches.valid_launches(records), records)
    assert min(dealt(found, "mid", "hour")) >= 40 and min(dealt(found, "mid")) >= 40


def test_a_replayed_table_has_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "stored_bytes", lambda df: 1 << 30)
    assert replay.stage_as_files(made_up_records(spark), "bus_offset", f"{tmp_path}/landing") >= 60


def batch_writes(spark, tmp_path, monkeypatch):
    """One micro-batch of many tasks, and the plans of what it wrote."""
    plans, write = [], common.write_batch
    monkeypatch.setattr(common, "write_batch", lambda df, *a: (plans.append(df._jdf.queryExecution().optimizedPlan().toString()), write(df, *a)))
    with common.settings(spark, {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"}):
        new = dau_stream.first_launches_of_batches(made_up_records(spark), spark.createDataFrame([], dau_stream.IMPORTED_SCHEMA))
        dau_stream.write_first_launches(new, 0, dau_stream.DauStreamLayout(f"{tmp_path}/dau"))
    return plans


def test_totals_of_a_batch_are_summed_in_many_tasks(spark, tmp_path, monkeypatch):
    assert "Repartition 1, true" in batch_writes(spark, tmp_path, monkeypatch)[-1]


def test_a_batch_writes_few_files_for_a_day(spark, tmp_path, monkeypatch):
    batch_writes(spark, tmp_path, monkeypatch)
    days = list((tmp_path / "dau/dau").glob("log_date=*/batch_id=0"))
    assert len(days) == 3 and all(len(list(day.glob("part-*"))) <= 8 for day in days)
    assert spark.read.parquet(f"{tmp_path}/dau/dau").count() == 600


def test_literal_batches_are_sorted_in_small_tasks(spark, tmp_path, monkeypatch):
    sizes, name = [], "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    monkeypatch.setattr(dau_stream, "literal_batch", lambda spark, batch, *a: sizes.append(batch.sparkSession.conf.get(name)))
    before = spark.conf.get(name)
    made_up_records(spark).write.parquet(f"{tmp_path}/landing")
    stream = common.file_stream(spark, f"{tmp_path}/landing", tables.LOG_RECORDS_SCHEMA, 100)
    seen = spark.createDataFrame([], dau_stream.IMPORTED_SCHEMA)
    common.run_to_end(dau_stream.start_literal_stream(spark, stream, seen, f"{tmp_path}/dau", common.DRAIN))
    assert [int(size.rstrip("b")) for size in sizes] == [replay.TASK_BYTES] and spark.conf.get(name) == before
