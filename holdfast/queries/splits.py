"""Queries that create a leakage-free train/test split and audit splits saved as subscriber ID lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from holdfast.operators import splits
from holdfast.plans.splitting import publish_split
from holdfast.queries import sql_fragments as sql
from holdfast.sources.tables import read_table, read_tables
from holdfast.sources.zones import scratch_lake

_SPLIT_LISTS_CTES = f"""
WITH entries AS (
    SELECT DISTINCT experiment, side, base_id FROM experiment_lists
    WHERE base_id IS NOT NULL AND side IN ('train', 'test')),
silver AS (SELECT {sql.BASE_ID} AS base_id, * FROM silver_subscribers)
"""


def _read_silver_and_lists(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(
        read_tables(spark, data_dir, "silver_subscribers", "experiment_lists").values()
    )


def subscriber_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an 80/20 train/test split that keeps replicas together, and return each subscriber's assignment."""
    split = publish_split(
        scratch_lake(spark), read_table(spark, data_dir, "silver_subscribers")
    )
    return split.rows.groupBy("base_id", "side").agg(count("*").alias("n_rows"))


def split_rows_by_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the train and test sets of earlier experiments from their saved ID lists."""
    return splits.apply_split_lists(*_read_silver_and_lists(spark, data_dir))


SPLIT_ROWS_BY_ID_LISTS_SQL = (
    f"{_SPLIT_LISTS_CTES} SELECT * FROM entries JOIN silver USING (base_id)"
)


def split_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit saved splits for subscribers in both train and test, and count the leaked rows."""
    return splits.summarise_split_leakage(*_read_silver_and_lists(spark, data_dir))


SPLIT_LEAK_CHECK_SQL = f"""{_SPLIT_LISTS_CTES},
shared AS (
    SELECT experiment, base_id FROM entries WHERE side = 'train'
    INTERSECT SELECT experiment, base_id FROM entries WHERE side = 'test'),
counts AS (
    SELECT experiment, count(*) FILTER (side = 'train') AS n_train_ids, count(*) FILTER (side = 'test') AS n_test_ids,
           (SELECT count(*) FROM shared WHERE experiment = entries.experiment) AS n_shared_ids,
           (SELECT count(*) FROM shared JOIN silver USING (base_id) WHERE experiment = entries.experiment)
               AS n_leaked_rows
    FROM entries GROUP BY experiment)
SELECT *, n_shared_ids = 0 AS leak_free FROM counts
"""


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the class balance of the train and test sets in each saved split."""
    return splits.summarise_class_balance(*_read_silver_and_lists(spark, data_dir))


SPLIT_CLASS_BALANCE_SQL = f"""{_SPLIT_LISTS_CTES}
SELECT experiment, side, churn, count(*) AS n_rows, count(DISTINCT base_id) AS n_subscribers,
       100 * {sql.safe_divide("count(*)", "sum(count(*)) OVER (PARTITION BY experiment, side)")} AS pct
FROM entries JOIN silver USING (base_id) GROUP BY experiment, side, churn
"""
