"""Train/test splits that keep all replicas of a subscriber together, and audits of saved splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from holdfast.functions.draws import SEED, row_hash, uniform_draw
from holdfast.functions.numbers import percent
from holdfast.functions.outcomes import is_churned, has_label
from holdfast.operators.joins import LookupTable
from holdfast.operators.replicas import with_base_id

TEST_SHARE = 0.2
TRAIN, TEST = "train", "test"


class LeakageError(RuntimeError):
    """Raised when a subscriber appears in both the train and test sets."""


def labelled_rows(rows: DataFrame) -> DataFrame:
    """Return the rows eligible for splitting: those with a customer id and a known label."""
    return with_base_id(rows.filter(col("customer_id").isNotNull() & has_label()))


def _assign_side(random_value: Column, test_fraction: float) -> Column:
    return when(random_value < test_fraction, TEST).otherwise(TRAIN)


def split_by_subscriber(
    rows: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Assign ``side`` from ``base_id`` alone, so the split needs no shuffle and is stable as the table grows."""
    return rows.withColumn(
        "side", _assign_side(uniform_draw("side", "base_id", seed=seed), test_fraction)
    )


def split_by_row(
    rows: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Assign ``side`` per row. This leaks replicas between train and test, and exists to measure that leakage."""
    return rows.withColumn(
        "side",
        _assign_side(
            uniform_draw("row side", row_hash(rows.columns), seed=seed), test_fraction
        ),
    )


def assign_folds(rows: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``fold`` that is constant per subscriber and independent of ``side``."""
    return rows.withColumn(
        "fold",
        floor(uniform_draw("fold", "base_id", seed=seed) * n_folds).cast("int") + 1,
    )


def get_train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training set."""
    return split_df.filter(col("side") == TRAIN)


def get_test_rows(split_df: DataFrame) -> DataFrame:
    """Return the test set."""
    return split_df.filter(col("side") == TEST)


def split_summary(split_df: DataFrame) -> DataFrame:
    """Summarise the train and test sets: row and subscriber counts, class balance, and subscriber overlap."""
    side_counts = [
        struct(
            lit(side).alias("side"),
            count_if(col("side") == side).alias("n_rows"),
            count_if((col("side") == side) & is_churned()).alias("n_churned"),
        )
        for side in (TRAIN, TEST)
    ]
    subscribers = split_df.groupBy("base_id").agg(
        count("*").alias("n_all_rows"), array(*side_counts).alias("sides")
    )
    return (
        subscribers.select("n_all_rows", inline("sides"))
        .filter(col("n_rows") > 0)
        .groupBy("side")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_subscribers"),
            F.sum("n_churned").alias("n_churned"),
            percent(F.sum("n_churned"), F.sum("n_rows")).alias("churn_pct"),
            count_if(col("n_rows") < col("n_all_rows")).alias("n_shared_subscribers"),
        )
    )


def require_no_leakage(summary: DataFrame) -> None:
    """Raise ``LeakageError`` if a ``split_summary`` shows subscribers in both the train and test sets."""
    overlap = summary.filter(col("n_shared_subscribers") > 0).first()
    if overlap:
        raise LeakageError(
            f"{overlap.n_shared_subscribers} subscribers are on both sides of the split"
        )


def _valid_entries(assignments: DataFrame) -> DataFrame:
    is_valid = col("base_id").isNotNull() & col("side").isin(TRAIN, TEST)
    return assignments.filter(is_valid).select("experiment", "side", "base_id")


def _rows_with_ids(silver: DataFrame) -> DataFrame:
    return with_base_id(silver.filter(col("customer_id").isNotNull()))


def apply_split_lists(silver: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join Silver rows to the saved train/test assignments of each experiment."""
    entries = _valid_entries(assignments).distinct()
    return (
        LookupTable(entries, ["base_id"])
        .join(_rows_with_ids(silver))
        .select(*entries.columns, *silver.columns)
    )


def summarise_split_leakage(silver: DataFrame, assignments: DataFrame) -> DataFrame:
    """For each experiment, count the subscribers in train, in test and in both, and the leaked Silver rows."""
    membership = (
        _valid_entries(assignments)
        .groupBy("experiment", "base_id")
        .agg(*[bool_or(col("side") == side).alias(side) for side in (TRAIN, TEST)])
    )
    row_counts = (
        _rows_with_ids(silver).groupBy("base_id").agg(count("*").alias("n_rows"))
    )
    is_shared = col(TRAIN) & col(TEST)
    return (
        membership.join(row_counts, "base_id", "left")
        .groupBy("experiment")
        .agg(
            count_if(TRAIN).alias("n_train_ids"),
            count_if(TEST).alias("n_test_ids"),
            count_if(is_shared).alias("n_shared_ids"),
            zeroifnull(F.sum(when(is_shared, col("n_rows")))).alias("n_leaked_rows"),
            (count_if(is_shared) == 0).alias("leak_free"),
        )
    )


def summarise_class_balance(silver: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count rows and subscribers per experiment, ``side`` and label, with each label's percentage of that set."""
    split_keys = ("experiment", "side")
    # Aggregating before the join leaves one row per subscriber and label, regardless of the replica count.
    row_counts = (
        _rows_with_ids(silver)
        .groupBy("base_id", "churn")
        .agg(count("*").alias("n_rows"))
    )
    class_counts = (
        row_counts.join(_valid_entries(assignments).distinct(), "base_id")
        .groupBy(*split_keys, "churn")
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_subscribers"))
    )
    return class_counts.withColumn(
        "pct", percent("n_rows", F.sum("n_rows").over(Window.partitionBy(*split_keys)))
    )
