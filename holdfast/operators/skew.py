"""Hot key detection and balanced repartitioning of skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    explode,
    least,
    lit,
    sequence,
    zeroifnull,
)

from holdfast.concurrency import MAX_TASK_ROWS, get_parallelism
from holdfast.functions.draws import row_hash

_MIN_HOT_KEYS, _MAX_HOT_KEYS = 1_000, 100_000
_MIN_HOT_KEY_ROWS = 100
_BLOCK_ROWS = 1_000


@dataclass(frozen=True)
class SkewProfile:
    """A table's row count and a predicate matching its hot keys, which can also be applied to other tables."""

    n_rows: int
    is_hot: Column


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> SkewProfile:
    """Find keys that would fill half a task or account for 0.1% of the rows. Only sketches are shuffled."""
    top_k = min(max(2 * get_parallelism(df.sparkSession), _MIN_HOT_KEYS), _MAX_HOT_KEYS)
    key_hash = row_hash(keys)
    sketch = call_function("approx_top_k", key_hash, lit(top_k), lit(10 * top_k))
    n_rows, most_frequent = df.agg(F.count("*"), sketch).collect()[0]
    hot_threshold = max(n_rows / top_k, _MIN_HOT_KEY_ROWS)
    return SkewProfile(
        n_rows,
        key_hash.isin(
            [hashed for hashed, count in most_frequent if count > hot_threshold]
        ),
    )


def repartition_deterministically(df: DataFrame) -> DataFrame:
    """Repartition evenly based only on the data, independent of storage layout and cluster size.

    Heavily duplicated rows would all hash to one partition, so they are salted by duplicate index.
    Indexing them requires an extra shuffle, which is skipped if the row hashes show no heavy duplication.
    """
    hash_counts = df.groupBy(row_hash(df.columns)).count()
    n_rows, max_copies = hash_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).collect()[0]
    n_partitions = max(
        math.ceil(math.sqrt(n_rows / _BLOCK_ROWS)), math.ceil(n_rows / MAX_TASK_ROWS), 1
    )
    if max_copies > _BLOCK_ROWS:
        counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    else:
        counted = df.withColumn("_copies", lit(1).cast("bigint"))
    blocks = counted.withColumn(
        "_first", explode(sequence(lit(0), col("_copies") - 1, lit(_BLOCK_ROWS)))
    )
    repartitioned = blocks.repartition(n_partitions, row_hash([*df.columns, "_first"]))
    block_size = least(col("_copies") - col("_first"), lit(_BLOCK_ROWS)).cast("int")
    return repartitioned.withColumn(
        "_copy", explode(array_repeat(lit(0), block_size))
    ).select(*df.columns)
