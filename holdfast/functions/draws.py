"""Deterministic, hash-based pseudorandom values.

``rand`` and ``randomSplit`` depend on partitioning and row order, so results can change on a task retry or
a different cluster. A hash-based value depends only on the row's contents.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

from holdfast.functions.text import sql_name

SEED = 42


def row_hash(columns: Iterable[str]) -> Column:
    """Return a null-aware 64-bit hash of the columns. Plain ``xxhash64`` hashes (a, null) and (null, a) identically."""
    return expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in map(sql_name, columns))})"
    )


def uniform_draw(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Hash the keys to a uniform value in [0, 1). Different salts or seeds give independent values."""
    hashed = xxhash64(lit(f"{salt}:{seed}"), *keys)
    return shiftrightunsigned(hashed, 11) / float(2**53)
