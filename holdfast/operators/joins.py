"""Lookup joins and group totals that do not assume either side is small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    equal_null,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from holdfast.concurrency import get_parallelism
from holdfast.functions.draws import row_hash
from holdfast.operators.skew import SkewProfile, detect_hot_keys
from holdfast.sources.scratch import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
_SALTS_PER_TASK = 8


class LookupTable:
    """A lookup table of unknown size with primitive columns, for joins to large tables that may be skewed.

    The table is materialized once and its size measured. Otherwise Spark would estimate the size from its
    inputs and shuffle the other side of the join before learning the actual size.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], max_bytes: int = BROADCAST_BYTES
    ) -> None:
        broadcast_enabled = not rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        self.rows = materialize(rows)
        self.keys = list(keys)
        self.is_small = broadcast_enabled and _size_in_bytes(self.rows) <= max_bytes

    def census(self, rows: DataFrame) -> SkewProfile | None:
        """Return a skew profile reusable for any subset of ``rows``, or None if the lookup will be broadcast."""
        return None if self.is_small else detect_hot_keys(rows, self.keys)

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        skew_profile: SkewProfile | None = None,
    ) -> DataFrame:
        """Join ``rows`` to this lookup using a null-safe inner, left, semi or anti join.

        A small lookup is broadcast. Otherwise hot keys are salted to spread their rows across tasks,
        and the matching lookup rows are replicated for each salt value.
        """
        if self.is_small:
            return _null_safe_join(rows, broadcast(self.rows), self.keys, how)

        n_salts = _SALTS_PER_TASK * get_parallelism(rows.sparkSession)
        is_hot = (skew_profile or self.census(rows)).is_hot
        # The salt is independent of row order, so a retried task assigns the same salts.
        hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
        salt = pmod(
            xxhash64(spark_partition_id(), row_hash(hashable_cols)), lit(n_salts)
        )
        salted_df = rows.withColumn("_salt", when(is_hot, salt).otherwise(0))
        max_salt = when(is_hot, n_salts - 1).otherwise(0).cast("bigint")
        replicated_lookup = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), max_salt))
        )
        return _null_safe_join(
            salted_df, replicated_lookup, [*self.keys, "_salt"], how
        ).drop("_salt")


def _size_in_bytes(rows: DataFrame) -> int:
    string_cols = [
        col(name).cast("string")
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = octet_length(concat_ws("", lit(""), *string_cols)) + 16 * len(
        rows.columns
    )
    return rows.agg(F.sum(row_bytes)).collect()[0][0] or 0


def _null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def split_by_files(table: DataFrame, paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stored table into rows from the files in ``paths.file_path`` and the rest. Each scans only its own files."""
    in_files = file_path().isin(
        [row.file_path for row in paths.select("file_path").distinct().collect()]
    )
    return table.filter(in_files), table.filter(~in_files)


def file_path() -> Column:
    """Return the source file path of each row in a stored table."""
    return col("_metadata.file_path")


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a table-wide aggregate as a scalar subquery for use in row-level expressions."""
    return rows.agg(aggregate).scalar()


def with_group_total(
    counts: DataFrame, by: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add the per-group sum of ``column`` without moving a whole group to one task, as a window would."""
    counts = materialize(counts)
    if not by:
        return counts.withColumn(output_col, global_aggregate(counts, F.sum(column)))
    return LookupTable(
        counts.groupBy(*by).agg(F.sum(column).alias(output_col)), by
    ).join(counts)
