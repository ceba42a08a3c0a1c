"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many bytes (by the caller's measure) are broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def join_lookup(
    big: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    size_bytes: Column,
    how: str = "inner",
    limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``big`` with a lookup table keyed by ``on``.

    ``size_bytes`` is a per-row byte measure of the lookup table (for example
    the lengths of its text columns plus a fixed overhead); its sum is
    computed first. Under ``limit`` the lookup is broadcast and ``big`` is
    never shuffled, which also keeps a key that holds a third of ``big`` from
    landing in one task. Over it, a shuffle join is planned and adaptive
    execution splits skewed partitions of ``big``, which is safe because the
    lookup holds one row per key.
    """
    total = lookup.agg(F.sum(size_bytes)).collect()[0][0] or 0
    side = F.broadcast(lookup) if total <= limit else lookup
    return big.join(side, on, how)
