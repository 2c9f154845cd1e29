"""Helpers shared by the corpus operations: packed input rows, size-checked broadcasts, chunks.

Operations that add working columns first pack each input row into one struct column, so
that a caller's extra columns can never clash with them.
"""

from __future__ import annotations

import ctypes
import gc
import math
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.sources.tables import table_path

# White space that separates words: space and the control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW = "row"


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def packed(df: DataFrame, *columns: Column, keep: Sequence[str] | None = None) -> DataFrame:
    """The input row as one struct column ``row``, beside the given working columns.

    ``keep`` names the input columns to carry along; all by default.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in keep or df.columns]).alias(ROW), *columns)


def broadcast_if_small(df: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """Hint a broadcast only when ``df`` has at most ``max_rows`` rows; else the join shuffles.

    ``df`` should be materialized: it is counted here and read again by the join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def chunk_count(df: DataFrame, text: str, bytes_per_chunk: int) -> int:
    """How many chunks of about ``bytes_per_chunk`` the column ``text`` fills (1 at least)."""
    total = df.agg(F.sum(F.octet_length(df[text]) + F.lit(16))).first()[0] or 0
    return max(1, math.ceil(total / bytes_per_chunk))


def give_back_memory() -> None:
    """Return what this Python worker has freed to the system: Spark keeps workers for the stages that follow."""
    gc.collect()
    pa.default_memory_pool().release_unused()  # Arrow keeps what its columns took
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim is not None:
            trim(0)
