"""Deduplication for tables in which most rows are unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.functions.draws import row_hash
from holdfast.operators.joins import LookupTable


def distinct_rows(df: DataFrame, screen_by: Sequence[str] = ()) -> DataFrame:
    """Remove exact duplicates, shuffling only candidate duplicate rows where possible.

    An eager first pass shuffles only a hash of the ``screen_by`` columns (all columns by default). Rows with the
    same hash are then compared in full, so neither ``screen_by`` nor hash collisions affect the result. Falls back
    to a full ``distinct`` if there are too many duplicate hashes to broadcast.
    """
    if df.isStreaming:
        return df.distinct()
    hashed_df = df.withColumn("_screen", row_hash(screen_by or df.columns))
    duplicate_hashes = LookupTable(
        hashed_df.groupBy("_screen").count().filter(col("count") > 1).select("_screen"),
        ["_screen"],
    )
    if duplicate_hashes.rows.count() == 0:
        return df
    if not duplicate_hashes.is_small:
        return df.distinct()
    unique_df, candidates_df = (
        duplicate_hashes.join(hashed_df, how).drop("_screen")
        for how in ("anti", "semi")
    )
    return unique_df.union(candidates_df.distinct())
