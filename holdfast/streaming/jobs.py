"""Streaming counterparts of the batch jobs. Both use the same operators, so their results match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from holdfast import schemas
from holdfast.modeling.scoring import load_model, predict
from holdfast.operators.changes import daily_churn
from holdfast.operators.cleaning import apply_row_cleaning_rules
from holdfast.operators.decision_quality import metrics_at_threshold
from holdfast.operators.kpis import kpi_table
from holdfast.sources.zones import Lake
from holdfast.streaming.feeds import Feed, append_to_zone, refresh_zone
from holdfast.streaming.repeats import (
    ROCKSDB_STATE_OPTIONS,
    deduplicate_stream,
    find_new_rows,
)


def keep_silver(lake: Lake, feed: Feed, schema: StructType = schemas.RAW) -> None:
    """Clean incoming raw rows, deduplicate them against Silver and append the new ones."""
    silver_zone = lake["silver"]

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        if not silver_zone.exists():
            return batch_df.distinct()
        silver_df = silver_zone.read()
        # Include total_charges to distinguish the many customers who share a placeholder id.
        keys = schemas.existing_columns(
            silver_df,
            schemas.existing_columns(batch_df, ["customer_id", "total_charges"]),
        )
        return find_new_rows(batch_df, silver_df, keys)

    append_to_zone(
        feed,
        apply_row_cleaning_rules(feed.open(lake.spark, schema)),
        silver_zone,
        deduplicate_batch,
    )


def keep_kpis(lake: Lake, feed: Feed) -> None:
    """Refresh the KPI table as Silver rows arrive."""
    refresh_zone(feed, kpi_table(feed.open(lake.spark, schemas.SILVER)), lake["kpis"])


def keep_daily_churn(lake: Lake, feed: Feed) -> None:
    """Refresh churn per day and contract. Each update is counted once on its event date, however late it arrives."""
    changes_df = feed.open(lake.spark, schemas.UPDATES).filter(
        col("changed_at").isNotNull()
    )
    events_df = changes_df.select(
        "update_id", "changed_at", "sent_at", "contract", "churn"
    )
    refresh_zone(
        feed,
        daily_churn(deduplicate_stream(events_df, ["update_id"])),
        lake["daily_churn"],
        ROCKSDB_STATE_OPTIONS,
    )


def keep_predictions(lake: Lake, feed: Feed) -> None:
    """Score incoming subscribers with the latest model published at job startup."""
    subscribers_df = feed.open(lake.spark, schemas.UNLABELLED)
    append_to_zone(
        feed,
        predict(load_model(lake["model"]), subscribers_df),
        lake["current_predictions"],
    )


def keep_model_monitor(lake: Lake, feed: Feed) -> None:
    """Refresh each model's precision and recall at the operating threshold as outcomes arrive."""
    refresh_zone(
        feed,
        metrics_at_threshold(feed.open(lake.spark, schemas.SCORES)),
        lake["model_monitor"],
    )
