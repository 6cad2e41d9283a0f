"""Maintain the latest feature row for each customer id from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast import schemas
from holdfast.operators.changes import split_affected_rows, get_latest_changes
from holdfast.operators.features import gold_features
from holdfast.sources.scratch import materialize
from holdfast.sources.zones import Lake
from holdfast.streaming.feeds import Feed


def read_latest_features(lake: Lake) -> DataFrame:
    """Read the latest Gold features for each customer id, with their source ``update_id``."""
    return lake["latest_features"].read().drop("changed_at")


def upsert_features(lake: Lake, changes_df: DataFrame) -> None:
    """Upsert a batch of changes into the feature table and publish it. Only rows for changed ids are shuffled.

    The latest change across the table and the batch is kept, so late-arriving data never overwrites a newer
    record, and replaying a batch after a restart is idempotent.
    """
    zone = lake["latest_features"]
    features_df = gold_features(
        get_latest_changes(changes_df), carry=["update_id", "changed_at"]
    )
    if zone.exists():
        updates_df = materialize(features_df)
        affected = split_affected_rows(zone.read(), updates_df)
        features_df = affected.others.unionByName(
            get_latest_changes(affected.rows.unionByName(updates_df))
        )
    zone.replace(features_df)


def keep_latest_features(lake: Lake, feed: Feed) -> None:
    """Upsert each micro-batch of the change feed into the latest features table."""
    changes_df = feed.open(lake.spark, schemas.UPDATES)
    feed.run(
        changes_df.writeStream.foreachBatch(lambda df, _: upsert_features(lake, df)),
        lake["latest_features"],
    )
