"""Subscriber-level train/test split jobs that report each set's size and class balance, and fail on data leakage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.operators import splits
from holdfast.operators.joins import global_aggregate
from holdfast.sources.zones import Lake


@dataclass(frozen=True)
class Split:
    """A train/test split checked for leakage: rows with a ``side`` column, and the persisted summary of both sets."""

    rows: DataFrame
    summary: DataFrame

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return splits.get_train_rows(self.rows)

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return splits.get_test_rows(self.rows)

    def size(self, count_column: str, side: str | None = None) -> Column:
        """Return a count from the summary for the given ``side``, or the total across both sets if omitted."""
        return global_aggregate(
            self.summary.filter(col("side") == side) if side else self.summary,
            F.sum(count_column),
        )


def _validate_split(lake: Lake, split_df: DataFrame) -> Split:
    summary = lake.report("split_summary").replace(splits.split_summary(split_df))
    splits.require_no_leakage(summary)
    return Split(split_df, summary)


def build_validated_split(lake: Lake, df: DataFrame) -> Split:
    """Split by ``base_id`` and check for leakage. Both sets are filters on ``df``; only the summary is written."""
    return _validate_split(lake, splits.split_by_subscriber(df))


def publish_split(lake: Lake, df: DataFrame) -> Split:
    """Write labelled rows to the ``side=train`` and ``side=test`` partitions, then validate the written data."""
    split_df = splits.split_by_subscriber(splits.labelled_rows(df))
    return _validate_split(lake, lake["split"].replace(split_df, partition_by="side"))
