"""Stable hashes of column values, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_MASK = 0x7FFFFFFFFFFFFFFF


def stable_id(*cols: Column | str) -> Column:
    """A non-negative 63-bit id that depends only on the given values.

    ``xxhash64`` runs in generated code; clearing the sign bit keeps ids
    non-negative.  Collisions need about 2**31 distinct keys to become likely.
    """
    return F.xxhash64(*cols).bitwiseAND(F.lit(_LONG_MASK))


def unit_interval(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) that depends only on ``seed`` and the given values."""
    h = F.xxhash64(F.lit(int(seed)), *cols).bitwiseAND(F.lit(_LONG_MASK))
    return h.cast("double") / F.lit(float(2**63))
