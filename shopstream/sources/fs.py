"""File-system checks through Hadoop's FileSystem API (works for any cluster store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made for its own intermediate rows."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file as one string."""
    return spark.read.option("wholetext", True).text(path).first()[0]


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all; it must not exist yet."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    hidden = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.tmp")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hidden, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(target) or not fs.rename(hidden, target):
        raise RuntimeError(f"{path} exists already or can't be written")
