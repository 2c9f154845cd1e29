"""Seeded random draws computed from a hash of (seed, ids, salt).

Each draw depends only on its inputs, never on partitioning or task order, so a job
gives the same rows at any parallelism and after any task retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def _hash(seed: Column, salt: str, *ids: Column) -> Column:
    return F.xxhash64(seed, F.lit(salt), *ids)


def uniform_unit(seed: Column, salt: str, *ids: Column) -> Column:
    """Uniform double in [0, 1) with 53 random bits."""
    return F.shiftrightunsigned(_hash(seed, salt, *ids), 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: Column, salt: str, lo: int | Column, hi: int | Column, *ids: Column) -> Column:
    """Uniform integer in [lo, hi], both ends included."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    span = (hi_c - lo_c + F.lit(1)).cast("bigint")
    return lo_c + F.pmod(F.shiftrightunsigned(_hash(seed, salt, *ids), 1), span)


def geometric_count(seed: Column, salt: str, stop_prob: Column, *ids: Column) -> Column:
    """Number of successes before the first stop, P(k) = q (1 - q)^k for q = ``stop_prob``.

    Inverse transform of a uniform u in (0, 1]: k = floor(ln u / ln(1 - q)).
    """
    u = F.lit(1.0) - uniform_unit(seed, salt, *ids)
    return F.when(stop_prob >= F.lit(1.0), F.lit(0)).otherwise(
        F.floor(F.log(u) / F.log(F.lit(1.0) - stop_prob)).cast("int"))
