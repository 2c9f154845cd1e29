"""Checkpoints leave no shuffle files behind."""

from pyspark.sql import functions as F

from shopstream import session


def shuffle_files_deleted(df):
    """Whether the query behind ``df`` is told to delete its shuffle files when it is done."""
    return "RemoveShuffleFiles" in df._jdf.queryExecution().shuffleCleanupMode().toString()


def test_materialize_deletes_the_shuffle_files_behind_it(spark, monkeypatch):
    made, name = [], "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, frame = spark.conf.get(name), type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a, **b: (made.append(shuffle_files_deleted(df)), checkpoint(df, *a, **b))[1])
    counts = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    assert session.materialize(counts).count() == counts.count() == 7
    assert made == [True] and spark.conf.get(name) == before
