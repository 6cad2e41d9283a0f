"""Ingestion jobs: load branch exports, validate raw rows, and upsert change batches.

Accepted and quarantined rows are written in one pass to the ``verdict=...`` partitions of a single version, so
every row lands in exactly one of them even if the job is interrupted and rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.concurrency import run_concurrently
from holdfast.operators.changes import MergeResult, upsert
from holdfast.operators.exports import parse_export_lines, parse_exports
from holdfast.operators.validation import validate_rows
from holdfast.schemas import SUBSCRIBER_COLUMNS
from holdfast.sources.zones import Lake, Zone


@dataclass(frozen=True)
class IngestResult:
    """The accepted and quarantined rows written for an ingested batch."""

    accepted: DataFrame
    quarantined: DataFrame


def _write_by_verdict(zone: Zone, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    written_df = zone.replace(df, partition_by="verdict")
    is_accepted = col("verdict") == "accepted"
    return written_df.filter(is_accepted).drop("verdict"), written_df.filter(
        ~is_accepted
    ).drop("verdict")


def load_exports(lake: Lake, files: DataFrame) -> IngestResult:
    """Parse each file into the raw schema using its own header, and quarantine malformed lines.

    ``files`` has one row per file (file_name, csv_text), or one per line as returned by ``read_export_lines``.
    """
    parse = parse_exports if "csv_text" in files.columns else parse_export_lines
    accepted, malformed = _write_by_verdict(lake["exports"], parse(files))
    return IngestResult(
        accepted.drop("malformed_line"), malformed.select("file_name", "malformed_line")
    )


def validate_and_quarantine(
    lake: Lake, raw: DataFrame, allowed_values: DataFrame
) -> IngestResult:
    """Validate raw rows and quarantine the invalid ones in full, along with their failure reasons."""
    accepted, quarantined = _write_by_verdict(
        lake["validated"], validate_rows(raw, allowed_values)
    )
    return IngestResult(accepted.select(raw.columns), quarantined)


def read_accepted_rows(zone: Zone) -> DataFrame:
    """Read the accepted raw subscriber rows from the zone's latest batch, for use as input to Silver."""
    return zone.read().filter(col("verdict") == "accepted").select(*SUBSCRIBER_COLUMNS)


def merge_into_silver(lake: Lake, changes: DataFrame) -> DataFrame:
    """Upsert a batch of changes into Silver, and return the table annotated with each row's merge action.

    Silver's schema is unchanged, so the previous version stays readable throughout. Actions are written to a report.
    """
    merge_result = upsert(lake["silver"].read(), changes)
    written_dfs = run_concurrently(
        lake.spark,
        lambda: lake["silver"].replace(merge_result.rows),
        lambda: lake.report("merge_actions").replace(merge_result.actions),
    )
    return MergeResult(*written_dfs).annotated()
