"""Streaming queries, each of which runs until its input table has been fully processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.features import gold_features
from holdfast.plans.publishing import retrain_model
from holdfast.queries import sql_fragments as sql
from holdfast.queries.evaluation import LEAVER_MEASURES_SQL, confusion_counts_sql
from holdfast.queries.zones import (
    BRONZE_TO_SILVER_SQL,
    KPI_BY_CONTRACT_SQL,
    WINNING_UPDATES_SQL,
)
from holdfast.sources.tables import read_table, table_path
from holdfast.sources.zones import scratch_lake
from holdfast.streaming import jobs
from holdfast.streaming.feeds import Feed
from holdfast.streaming.latest_features import (
    keep_latest_features,
    read_latest_features,
)


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally clean raw rows and append only new ones to Silver, avoiding a full rebuild."""
    lake = scratch_lake(spark)
    jobs.keep_silver(lake, Feed(table_path(data_dir, "bronze_subscribers")))
    return lake["silver"].read()


STREAM_BRONZE_TO_SILVER_SQL = BRONZE_TO_SILVER_SQL


def stream_gold_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard's per-contract KPIs as Silver rows arrive."""
    lake = scratch_lake(spark)
    jobs.keep_kpis(lake, Feed(table_path(data_dir, "silver_subscribers")))
    return lake["kpis"].read()


STREAM_GOLD_KPIS_SQL = KPI_BY_CONTRACT_SQL


def stream_daily_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported churn by day and contract, handling late and duplicate events."""
    lake = scratch_lake(spark)
    jobs.keep_daily_churn(lake, Feed(table_path(data_dir, "subscriber_updates")))
    return lake["daily_churn"].read()


STREAM_DAILY_CHURN_SQL = f"""
SELECT changed_at::DATE AS change_date, contract, count(*) AS n_updates, {sql.N_CHURNED} AS n_churned,
       100 * {sql.safe_divide("n_churned", "n_updates")} AS churn_pct,
       count(*) FILTER (sent_at::DATE > changed_at::DATE) AS n_late
FROM (SELECT DISTINCT ON (update_id) * FROM subscriber_updates)
WHERE changed_at IS NOT NULL GROUP BY change_date, contract
"""


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed as it arrives to maintain the latest feature row per customer ID."""
    lake = scratch_lake(spark)
    keep_latest_features(lake, Feed(table_path(data_dir, "subscriber_updates")))
    return read_latest_features(lake)


STREAM_LATEST_FEATURES_SQL = sql.features(
    f"({WINNING_UPDATES_SQL})", carry=["update_id"]
)


def stream_score_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then score subscriber records as they arrive."""
    lake = scratch_lake(spark)
    retrain_model(
        lake, gold_features(read_table(spark, data_dir, "silver_subscribers"))
    )
    jobs.keep_predictions(lake, Feed(table_path(data_dir, "current_subscribers")))
    return lake["current_predictions"].read()


def stream_confusion_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each model's precision and recall at the operating threshold as labels arrive."""
    lake = scratch_lake(spark)
    jobs.keep_model_monitor(lake, Feed(table_path(data_dir, "holdout_scores")))
    return lake["model_monitor"].read()


STREAM_CONFUSION_MONITOR_SQL = f"""
SELECT model_name, n_rows - tp - fp - fn - tn AS n_skipped, tp, fp, fn, tn, {LEAVER_MEASURES_SQL}
FROM (SELECT model_name, count(*) AS n_rows,
             {confusion_counts_sql("CASE WHEN p_churn BETWEEN 0 AND 1 THEN p_churn >= 0.3 END")}
      FROM holdout_scores GROUP BY model_name)
"""
