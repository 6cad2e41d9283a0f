"""Change feed processing: latest record per subscriber, upserts and daily change counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, to_date

from holdfast.functions.numbers import percent
from holdfast.functions.outcomes import is_churned
from holdfast.operators.joins import LookupTable, file_path, split_by_files
from holdfast.schemas import require_columns
from holdfast.sources.scratch import materialize

MERGE_KEY = "customer_id"
RECENCY_COLUMNS = ("changed_at", "update_id")
MERGE_COLUMNS = ("update_id", "merge_action")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per non-null merge key, by ``changed_at`` (null is earliest), then ``update_id``.

    The max is unaffected by duplicates and row order, so this can be applied per batch and again to their union.
    """
    payload_columns = [
        name for name in changes.columns if name not in (MERGE_KEY, *RECENCY_COLUMNS)
    ]
    packed_df = changes.filter(col(MERGE_KEY).isNotNull()).select(
        MERGE_KEY, struct(*RECENCY_COLUMNS, *payload_columns).alias("change")
    )
    latest_df = packed_df.groupBy(MERGE_KEY).agg(F.max("change").alias("change"))
    return latest_df.select(MERGE_KEY, "change.*").select(*changes.columns)


@dataclass(frozen=True)
class AffectedSplit:
    """A stored table split by a set of merge keys: the matched keys, the matched rows and the unmatched rows."""

    ids: DataFrame
    rows: DataFrame
    others: DataFrame


def split_affected_rows(target_df: DataFrame, changes: DataFrame) -> AffectedSplit:
    """Split a stored table into rows that do and do not match the merge keys in ``changes``.

    A key-only scan finds the files containing a match, and only rows from those files are joined. If there
    are few changed keys, no rows are shuffled.
    """
    changed_ids = LookupTable(changes.select(MERGE_KEY), [MERGE_KEY])
    key_stats = changed_ids.census(target_df)
    key_file_matches = materialize(
        changed_ids.join(
            target_df.select(MERGE_KEY, file_path()), "left_semi", key_stats
        ).distinct()
    )
    candidate_df, unaffected_df = split_by_files(target_df, key_file_matches)
    matched_df, unmatched_df = (
        changed_ids.join(candidate_df, how, key_stats)
        for how in ("left_semi", "left_anti")
    )
    return AffectedSplit(
        key_file_matches.select(MERGE_KEY).distinct(),
        matched_df,
        unmatched_df.unionByName(unaffected_df),
    )


@dataclass(frozen=True)
class MergeResult:
    """The merged table, and the ``update_id`` and ``merge_action`` for each changed key."""

    rows: DataFrame
    actions: DataFrame

    def annotated(self) -> DataFrame:
        """Return the merged rows with their ``update_id`` and ``merge_action`` ("kept", "updated" or "inserted")."""
        return (
            LookupTable(self.actions, [MERGE_KEY])
            .join(self.rows, "left")
            .fillna("kept", ["merge_action"])
        )


def upsert(target_df: DataFrame, changes: DataFrame) -> MergeResult:
    """Upsert each key's latest change into a stored table, replacing all matching rows. Data columns are preserved."""
    columns = [name for name in target_df.columns if name not in MERGE_COLUMNS]
    require_columns(changes, columns)
    latest_changes = materialize(
        get_latest_changes(changes.select(*RECENCY_COLUMNS, *columns))
    )
    affected = split_affected_rows(target_df, latest_changes)
    updated_ids = affected.ids.withColumn("merge_action", lit("updated"))
    actions = (
        latest_changes.select(MERGE_KEY, "update_id")
        .join(updated_ids, MERGE_KEY, "left")
        .fillna("inserted", ["merge_action"])
    )
    return MergeResult(
        affected.others.select(columns).union(latest_changes.select(columns)), actions
    )


def daily_churn(changes: DataFrame) -> DataFrame:
    """Count changes, reported churn and late-arriving records per day and contract, without deduplicating."""
    change_date = to_date("changed_at")
    return (
        changes.filter(col("changed_at").isNotNull())
        .groupBy(change_date.alias("change_date"), "contract")
        .agg(
            count("*").alias("n_updates"),
            count_if(is_churned()).alias("n_churned"),
            percent(count_if(is_churned()), count("*")).alias("churn_pct"),
            count_if(to_date("sent_at") > change_date).alias("n_late"),
        )
    )
