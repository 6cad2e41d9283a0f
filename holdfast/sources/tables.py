"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast import schemas

DECLARED_SCHEMAS = {
    "source_subscribers": schemas.SOURCE,
    "export_files": schemas.EXPORT_FILES,
    "bronze_subscribers": schemas.RAW,
    "silver_subscribers": schemas.SILVER,
    "current_subscribers": schemas.UNLABELLED,
    "subscriber_updates": schemas.UPDATES,
    "experiment_lists": schemas.EXPERIMENT_LISTS,
    "holdout_scores": schemas.SCORES,
    "allowed_values": schemas.ALLOWED_VALUES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to the Parquet schema if none is declared."""
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}
