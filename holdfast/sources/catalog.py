"""Catalog tables for SQL access, registered as external tables over a zone's files to avoid duplicating data."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from holdfast.functions.text import sql_name, to_sql_literal

log = logging.getLogger(__name__)

_LOCATION_PATTERN = r"(?m)^Location: (.*)$"


def get_table_locations(
    spark: SparkSession, database: str, tables: Iterable[str]
) -> list[str]:
    """Return the storage location of each given table that exists. A view's location is an empty string."""
    if not spark.catalog.databaseExists(sql_name(database)):
        return []
    metadata_df = spark.sql(
        f"SHOW TABLE EXTENDED IN {sql_name(database)} LIKE {to_sql_literal('|'.join(tables))}"
    )
    return [
        path
        for (path,) in metadata_df.select(
            regexp_extract("information", _LOCATION_PATTERN, 1)
        ).collect()
    ]


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table identifier, with the location to use if its database has to be created."""

    database: str
    table: str
    database_folder: str

    @property
    def name(self) -> str:
        """The qualified name, quoted for SQL."""
        return f"{sql_name(self.database)}.{sql_name(self.table)}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table through the catalog."""
        return spark.table(self.name)

    def point_at(self, spark: SparkSession, location: str, schema: StructType) -> None:
        """Register the table over the Parquet files at ``location``, atomically if its schema is unchanged."""
        database = sql_name(self.database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {to_sql_literal(self.database_folder)}"
        )
        if spark.catalog.tableExists(self.name):
            if spark.catalog.getTable(self.name).tableType != "EXTERNAL":
                self._set_aside(spark)
            elif self.read(spark).schema.simpleString() != schema.simpleString():
                spark.sql(f"DROP TABLE {self.name}")
            else:
                spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(location)}"
                )
                return
        spark.catalog.createTable(
            self.name, path=location, source="parquet", schema=schema
        )

    def _set_aside(self, spark: SparkSession) -> None:
        """Rename a managed table to free its name, since dropping it would delete its data files."""
        backup_name = f"{self.table}_replaced_{uuid.uuid4().hex[:8]}"
        spark.sql(
            f"ALTER TABLE {self.name} RENAME TO {sql_name(self.database)}.{sql_name(backup_name)}"
        )
        log.warning("%s was a managed table, and is kept as %s", self.name, backup_name)
