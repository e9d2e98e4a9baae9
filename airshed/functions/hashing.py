"""Seeded row hashes: reproducible randomness that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(row_id: Column | str, seed: int, salt: str | Column = "") -> Column:
    """A 64-bit hash of (seed, salt, row id); a random but repeatable sort key per row."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    s = F.lit(salt) if isinstance(salt, str) else salt
    return F.xxhash64(F.lit(int(seed)), s, rid)
