"""Subscriber deduplication and replica integrity checks for amplified data.

A placeholder id can heavily skew the data. These operators therefore use aggregations, which are partially
computed before the shuffle, and never a window partitioned by subscriber.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    struct,
    when,
)

from holdfast.functions.ids import base_id, replica_suffix
from holdfast.functions.numbers import finite_or_null, percent, ratio
from holdfast.functions.outcomes import is_churned
from holdfast.functions.text import named
from holdfast.operators.amplify import NOISE
from holdfast.operators.features import TENURE_BUCKETS, tenure_bucket


def with_base_id(df: DataFrame) -> DataFrame:
    """Add ``base_id`` as the first column, unless it is already present."""
    return df if "base_id" in df.columns else df.select(base_id().alias("base_id"), "*")


def deduplicate_subscribers(df: DataFrame) -> DataFrame:
    """Keep one row per ``base_id``, deterministically choosing the one that sorts first by all columns in order."""
    df = with_base_id(df)
    row_struct = struct(*[named(name) for name in df.columns if name != "base_id"])
    packed = df.select("base_id", row_struct.alias("row"))
    return (
        packed.groupBy("base_id")
        .agg(F.min("row").alias("row"))
        .select("base_id", "row.*")
    )


def key_counts(silver: DataFrame) -> DataFrame:
    """Return one row comparing the row count with distinct ids, subscribers and suffixes. Null counts as a value."""
    keys = {
        "n_customer_ids": col("customer_id"),
        "n_base_ids": base_id(),
        "n_suffixes": replica_suffix(),
    }
    has_null_id = least(count_if(col("customer_id").isNull()), lit(1))
    counts = silver.agg(
        count("*").alias("n_rows"),
        *[
            (count_distinct(key) + has_null_id).alias(name)
            for name, key in keys.items()
        ],
    )
    return counts.withColumns(
        {
            "rows_per_customer_id": ratio("n_rows", "n_customer_ids"),
            "rows_per_base_id": ratio("n_rows", "n_base_ids"),
        }
    )


def suffix_counts(silver: DataFrame) -> DataFrame:
    """Return the row count, subscriber count and churn percentage per replica suffix."""
    return silver.groupBy(replica_suffix().alias("suffix")).agg(
        count("*").alias("n_rows"),
        # Within one suffix, distinct ids are distinct subscribers.
        count_distinct("customer_id").alias("n_base_ids"),
        percent(count_if(is_churned()), count("*")).alias("churn_pct"),
    )


def replica_spread(silver: DataFrame, noise: float = NOISE) -> DataFrame:
    """For each replicated subscriber, check that charges vary only by noise and count distinct tenure buckets."""
    charges = finite_or_null("monthly_charges")
    bucket_bit = tenure_bucket([1 << i for i in range(len(TENURE_BUCKETS))])
    min_charges = F.min(charges)
    max_charges = F.max(charges)
    return (
        silver.filter(col("customer_id").isNotNull())
        .groupBy(base_id().alias("base_id"))
        .agg(
            count("*").alias("n_rows"),
            min_charges.alias("min_charges"),
            max_charges.alias("max_charges"),
            when(
                min_charges > 0, max_charges * (1 - noise) <= min_charges * (1 + noise)
            ).alias("within_noise"),
            bit_count(bit_or(bucket_bit)).cast("bigint").alias("n_buckets"),
        )
        .filter(col("n_rows") > 1)
    )


def labels_per_subscriber(silver: DataFrame) -> DataFrame:
    """Count subscribers by their number of distinct labels."""
    label_counts = (
        with_base_id(silver)
        .groupBy("base_id")
        .agg(count_distinct("churn").alias("n_labels"))
    )
    return label_counts.groupBy("n_labels").agg(count("*").alias("n_subscribers"))


def replica_count_histogram(silver: DataFrame) -> DataFrame:
    """Return the number of subscribers and total rows for each replica count."""
    counts = with_base_id(silver).groupBy("base_id").agg(count("*").alias("n_replicas"))
    return counts.groupBy("n_replicas").agg(
        count("*").alias("n_subscribers"), F.sum("n_replicas").alias("n_rows")
    )
