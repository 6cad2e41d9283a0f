"""The Bronze, Silver and Gold stages. Each reads the previous stage's published output and can run independently."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from holdfast import schemas
from holdfast.functions.text import snake_case_name
from holdfast.operators.amplify import amplify
from holdfast.operators.cleaning import clean
from holdfast.operators.features import gold_features
from holdfast.operators.kpis import sort_by_churn_desc, kpi_table
from holdfast.session import default_options
from holdfast.settings import DEFAULT_FACTOR
from holdfast.sources.csv import read_csv, write_csv
from holdfast.sources.zones import Lake, Zone

log = logging.getLogger(__name__)

# Spark's default 128 MB partitions hold millions of compressed rows, giving too few tasks to keep all cores busy.
_SHORT_TASKS = {"spark.sql.files.maxPartitionBytes": "32m"}


@dataclass(frozen=True)
class StageResult:
    """A stage's row counts and written output (``rows``). ``rows_read`` includes rereads after executor loss."""

    stage: str
    rows_read: int
    rows_written: int
    rows: DataFrame

    def __str__(self) -> str:
        output_summary = f"{self.rows_written} rows of {len(self.rows.columns)} columns"
        return f"{self.stage}: read {self.rows_read} rows, wrote {output_summary}"


def _observe_row_count(rows: DataFrame, observation: Observation) -> DataFrame:
    """Count rows during the write to avoid a second scan."""
    return rows.observe(observation, count("*").alias("n_rows"))


def _log_stage_result(result: StageResult) -> StageResult:
    log.info("%s", result)
    return result


def _run_stage(
    stage: str,
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    zone: Zone,
) -> StageResult:
    read_metrics = Observation()
    write_metrics = Observation()
    with default_options(source.sparkSession, _SHORT_TASKS):
        written_df = zone.replace(
            _observe_row_count(
                transform(_observe_row_count(source, read_metrics)), write_metrics
            )
        )
    rows_written = write_metrics.get["n_rows"]
    # Spark prunes subplans that turn out to be empty, along with their observations.
    rows_read = read_metrics.get["n_rows"] if rows_written else source.count()
    return _log_stage_result(StageResult(stage, rows_read, rows_written, written_df))


def read_bronze(
    lake: Lake, schema: StructType | None = None, line_breaks: bool = False
) -> DataFrame:
    """Read the Bronze zone with the given schema, or as string columns named by the CSV header.

    Ingested files have a bounded size and may contain multiline values. Externally written files are split across
    tasks, unless ``line_breaks`` is set to allow multiline values.
    """
    published_path = lake["bronze"].published()
    return read_csv(
        lake.spark,
        published_path or lake["bronze"].current(),
        schema,
        line_breaks or bool(published_path),
    )


def ingest(lake: Lake, source: DataFrame, factor: int = DEFAULT_FACTOR) -> StageResult:
    """Replace Bronze with the source as CSV, amplified ``factor`` times. Nothing is cleaned or renamed."""
    id_column = next(
        (name for name in source.columns if snake_case_name(name) == "customer_id"),
        "customer_id",
    )
    n_read = source.count()
    bronze = amplify(source, factor, id_column=id_column, n_rows=n_read)
    write_metrics = Observation()
    with lake["bronze"].new_version() as version_path:
        write_csv(_observe_row_count(bronze, write_metrics), version_path)
    return _log_stage_result(
        StageResult(
            "bronze",
            n_read,
            write_metrics.get["n_rows"],
            read_bronze(lake, bronze.schema),
        )
    )


def build_silver(
    lake: Lake,
    raw: DataFrame | None = None,
    *,
    require_all_columns: bool = False,
    strict_label: bool = False,
) -> StageResult:
    """Clean Bronze (or ``raw``, if given), validate the schema, and replace Silver with the result.

    Columns other than ``customer_id`` may be missing unless ``require_all_columns`` is set. With
    ``strict_label``, an unknown label becomes null instead of being treated as not churned.
    """

    def clean_and_validate(rows: DataFrame) -> DataFrame:
        silver = clean(rows, strict_label)
        schemas.require_columns(
            silver,
            schemas.SUBSCRIBER_COLUMNS if require_all_columns else ["customer_id"],
        )
        schemas.require_types(silver, schemas.SILVER)
        return silver

    return _run_stage(
        "silver",
        read_bronze(lake) if raw is None else raw,
        clean_and_validate,
        lake["silver"],
    )


def build_features(lake: Lake) -> StageResult:
    """Rebuild the Gold features from the current Silver table."""
    return _run_stage(
        "gold_features", lake["silver"].read(), gold_features, lake["features"]
    )


def build_kpis(lake: Lake, features: DataFrame) -> StageResult:
    """Rebuild the KPI table from ``features``. The returned rows are sorted by descending churn."""
    result = _run_stage("gold_kpis", features, kpi_table, lake["kpis"])
    return replace(result, rows=sort_by_churn_desc(result.rows))


def build_gold(lake: Lake) -> list[StageResult]:
    """Rebuild the Gold features, then rebuild the KPIs from the written features."""
    features = build_features(lake)
    return [features, build_kpis(lake, features.rows)]


def rebuild(
    lake: Lake, source: DataFrame, factor: int = DEFAULT_FACTOR
) -> list[StageResult]:
    """Run all stages in order. A failure stops the run and leaves each zone at a complete version, old or new."""
    lake.create_zones()
    return [ingest(lake, source, factor), build_silver(lake), *build_gold(lake)]
