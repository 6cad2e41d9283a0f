"""Queries that profile and deduplicate replicas: copies of a subscriber with distinct customer IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import replicas
from holdfast.queries import sql_fragments as sql
from holdfast.sources.tables import read_table

_SILVER_WITH_REPLICA_IDS = f"""(SELECT {sql.BASE_ID} AS base_id, regexp_extract(customer_id, '-r[0-9]+$') AS suffix, *
    FROM silver_subscribers)"""


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row count with distinct customer IDs, suffixes and base IDs to detect amplification."""
    return replicas.key_counts(read_table(spark, data_dir, "silver_subscribers"))


KEY_UNIQUENESS_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT [customer_id]) AS n_customer_ids, count(DISTINCT [base_id]) AS n_base_ids,
       count(DISTINCT [suffix]) AS n_suffixes, {sql.safe_divide("n_rows", "n_customer_ids")} AS rows_per_customer_id,
       {sql.safe_divide("n_rows", "n_base_ids")} AS rows_per_base_id
FROM {_SILVER_WITH_REPLICA_IDS}
"""


def replica_suffix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and churn rate per replica suffix to check completeness and consistency."""
    return replicas.suffix_counts(read_table(spark, data_dir, "silver_subscribers"))


REPLICA_SUFFIX_COUNTS_SQL = f"""
SELECT suffix, count(*) AS n_rows, count(DISTINCT base_id) AS n_base_ids,
       100 * {sql.safe_divide(sql.N_CHURNED, "count(*)")} AS churn_pct
FROM {_SILVER_WITH_REPLICA_IDS} GROUP BY suffix
"""


def replica_noise_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each subscriber's replicas against the noise tolerance and count the tenure buckets they span."""
    return replicas.replica_spread(read_table(spark, data_dir, "silver_subscribers"))


REPLICA_NOISE_CHECK_SQL = f"""
SELECT base_id, count(*) AS n_rows,
       min({sql.finite_or_null("monthly_charges")}) AS min_charges, max({sql.finite_or_null("monthly_charges")}) AS max_charges,
       CASE WHEN min_charges > 0 THEN max_charges * 0.98::DOUBLE <= min_charges * 1.02::DOUBLE END AS within_noise,
       count(DISTINCT {sql.TENURE_BUCKET}) AS n_buckets
FROM {_SILVER_WITH_REPLICA_IDS} WHERE base_id IS NOT NULL GROUP BY base_id HAVING count(*) > 1
"""


def replica_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of rows per subscriber to detect uneven amplification and placeholder IDs."""
    return replicas.replica_count_histogram(
        read_table(spark, data_dir, "silver_subscribers")
    )


REPLICA_COUNT_DISTRIBUTION_SQL = f"""
SELECT n_replicas, count(*) AS n_subscribers, n_replicas * count(*) AS n_rows
FROM (SELECT count(*) AS n_replicas FROM {_SILVER_WITH_REPLICA_IDS} GROUP BY base_id) GROUP BY n_replicas
"""


def label_constancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all replicas of a subscriber have the same label."""
    return replicas.labels_per_subscriber(
        read_table(spark, data_dir, "silver_subscribers")
    )


LABEL_CONSTANCY_SQL = f"""
SELECT n_labels, count(*) AS n_subscribers
FROM (SELECT count(DISTINCT churn) AS n_labels FROM {_SILVER_WITH_REPLICA_IDS} GROUP BY base_id) GROUP BY n_labels
"""


def one_row_per_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replicas by deterministically keeping one full row per original subscriber."""
    return replicas.deduplicate_subscribers(
        read_table(spark, data_dir, "silver_subscribers")
    )


ONE_ROW_PER_SUBSCRIBER_SQL = sql.DEDUPLICATED_SUBSCRIBERS
