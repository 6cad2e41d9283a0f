"""The data lake and its versioned zones.

Overwriting a directory deletes the old data before the new data is written, so an interrupted job loses both.
A zone is therefore replaced by writing a new version directory and then marking it as published::

    silver/churn_clean/version=v000007-5c1f09ab/part-....parquet
    silver/churn_clean/version=v000007-5c1f09ab/_PUBLISHED

Readers use the latest published version and never see a partial write. This also applies to direct Spark reads:
``spark.read.parquet("<root>/silver/churn_clean")`` returns each current row once, with a trailing ``version`` column.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.session import default_options
from holdfast.settings import DEFAULT_DATABASE
from holdfast.sources import files
from holdfast.sources.catalog import CatalogTable, get_table_locations
from holdfast.sources.scratch import is_scratch, scratch_folder

# Zone directories relative to the lake root, and table names for the zones registered in the catalog.
ZONE_FOLDERS = {
    "bronze": "bronze/churn_raw",
    "silver": "silver/churn_clean",
    "features": "gold/churn_features",
    "kpis": "gold/churn_kpis",
    "predictions": "gold/churn_predictions",
    "current_predictions": "gold/current_predictions",
    "split": "gold/churn_split",
    "latest_features": "gold/latest_features",
    "daily_churn": "gold/daily_churn",
    "model_monitor": "gold/model_monitor",
    "model": "models/rf_churn",
    "exports": "intake/exports",
    "validated": "intake/validated",
}
ZONE_TABLES = {
    "silver": "silver_churn_clean",
    "features": "gold_churn_features",
    "kpis": "gold_churn_kpis",
    "predictions": "gold_churn_predictions",
    "current_predictions": "gold_current_predictions",
    "latest_features": "gold_latest_features",
}
# These zones contain subdirectories, so their paths cannot be exposed as a single table.
NESTED_ZONES = ("split", "model", "exports", "validated")
REPORTS_FOLDER = "logs"

# Session options that control where the built-in queries publish their output.
ROOT_OPTION = "spark.holdfast.root"
DATABASE_OPTION = "spark.holdfast.database"

_VERSION_PATTERN = re.compile(r"(?:version=)?v([0-9]+)-\w+")
_PUBLISHED_MARKER = "_PUBLISHED"

# Keeping one writer open per output partition lets a task skip the sort before a partitioned write.
_UNSORTED_WRITE_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def track_and_prune_paths(
    owned_paths: list[files.OwnFolder], new_path: files.OwnFolder
) -> None:
    """Track a path created by this run, deleting the oldest once more than two are tracked."""
    owned_paths.append(new_path)
    if len(owned_paths) > 2:
        owned_paths.pop(0).remove()


class Zone:
    """A versioned dataset.

    Until a version is published, reads fall back to ``initial``, an existing table that is never modified,
    or else to unversioned files in the zone directory. With ``plainly_readable``, direct Spark reads of
    ``path`` resolve to the published version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: CatalogTable | None = None,
        initial: str | None = None,
        plainly_readable: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.table = table
        self._initial = initial
        self._plainly_readable = plainly_readable
        self._own_versions: list[files.OwnFolder] = []
        self._own_listings: list[files.OwnFolder] = []

    def _versions(self) -> list[tuple[int, str]]:
        matches = map(
            _VERSION_PATTERN.fullmatch, files.list_folder(self.spark, self.path)
        )
        return sorted(
            (int(match[1]), f"{self.path}/{match[0]}") for match in matches if match
        )

    def versions(self) -> list[str]:
        """Return the paths of all versions, published or not, oldest first."""
        return [path for _, path in self._versions()]

    def published(self) -> str | None:
        """Return the path of the latest published version, if any."""
        newest_first = reversed(self.versions())
        return next(
            (
                path
                for path in newest_first
                if files.exists(self.spark, f"{path}/{_PUBLISHED_MARKER}")
            ),
            None,
        )

    def _has_loose_files(self) -> bool:
        names = files.list_folder(self.spark, self.path)
        return any(
            files.is_data(name) and not _VERSION_PATTERN.fullmatch(name)
            for name in names
        )

    def exists(self) -> bool:
        """Return whether the zone has a published version, an initial table or unversioned data files."""
        return bool(self.published() or self._initial or self._has_loose_files())

    def current(self) -> str:
        """Return the path of the zone's current data."""
        current_path = self.published() or self._initial
        if not current_path and not self._has_loose_files():
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return current_path or self.path

    def superseded(self) -> list[str]:
        """Return versions older than the latest published one. New reads never use them, so they may be deleted."""
        published = self.published()
        versions = self.versions()
        return versions[: versions.index(published)] if published else []

    def next_folder(self) -> str:
        """Return a path for a new version, numbered above all existing ones."""
        next_version = max((version for version, _ in self._versions()), default=0) + 1
        return f"{self.path}/version=v{next_version:06d}-{uuid.uuid4().hex[:8]}"

    def publish(self, version_dir: str, schema: StructType | None = None) -> None:
        """Publish a fully written version and, given its Parquet schema, update the zone's catalog table."""
        files.make_marker(self.spark, f"{version_dir}/{_PUBLISHED_MARKER}")
        if self._plainly_readable:
            track_and_prune_paths(
                self._own_listings,
                files.write_sink_manifest(self.spark, self.path, version_dir),
            )
        if self.table and schema:
            self.table.point_at(self.spark, version_dir, schema)

    @contextmanager
    def new_version(self, schema: StructType | None = None) -> Iterator[str]:
        """Yield a new version path to write to, and publish it if the block succeeds.

        The last two versions written by this instance are retained, since a reader may still be using
        the previous one. Versions from other runs are never deleted.
        """
        version = files.OwnFolder(self.spark, self.next_folder())
        yield version.path
        self.publish(version.path, schema)
        track_and_prune_paths(self._own_versions, version)

    def read(self) -> DataFrame:
        """Read the zone's current data as Parquet."""
        return self.spark.read.parquet(self.current())

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Publish ``rows`` as a new Parquet version and return the stored data to avoid recomputation."""
        options = _UNSORTED_WRITE_OPTIONS if partition_by else {}
        with self.new_version(rows.schema) as version_dir, default_options(
            rows.sparkSession, options
        ):
            rows.write.parquet(version_dir, partitionBy=partition_by)
        return self.spark.read.schema(rows.schema).parquet(version_dir)


class Lake:
    """All zones under one root, which may be a local, HDFS or object-store path.

    ``database`` is the catalog database, or None to skip table registration. ``initial`` maps zone
    names to existing tables that serve as fallbacks until those zones are first published.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = DEFAULT_DATABASE,
        initial: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.zones: dict[str, Zone] = {}
        for name, zone_dir in ZONE_FOLDERS.items():
            in_catalog = database and name in ZONE_TABLES
            table = (
                CatalogTable(database, ZONE_TABLES[name], f"{self.root}/warehouse")
                if in_catalog
                else None
            )
            fallback_path = (initial or {}).get(name)
            self.zones[name] = Zone(
                spark,
                f"{self.root}/{zone_dir}",
                table,
                fallback_path,
                name not in NESTED_ZONES,
            )

    def __getitem__(self, name: str) -> Zone:
        return self.zones[name]

    def create_zones(self) -> None:
        """Create any missing zone directories, failing fast if the root is unreachable."""
        for zone in self.zones.values():
            files.make_folder(self.spark, zone.path)

    def report(self, name: str) -> Zone:
        """Return the zone that stores the named job report."""
        return Zone(self.spark, f"{self.root}/{REPORTS_FOLDER}/{name}")

    def report_names(self) -> list[str]:
        """List the names of the reports that jobs have written."""
        return files.list_folder(self.spark, f"{self.root}/{REPORTS_FOLDER}")

    def superseded(self) -> list[str]:
        """Return the paths of all superseded zone and report versions."""
        zones = [*self.zones.values(), *map(self.report, self.report_names())]
        return [path for zone in zones for path in zone.superseded()]


def scratch_lake(spark: SparkSession, **initial: str) -> Lake:
    """Create a scratch lake in the shared checkpoint directory, without catalog tables."""
    return Lake(spark, scratch_folder(spark, "lake"), None, initial)


def session_lake(spark: SparkSession, **inputs: str) -> Lake:
    """Return the lake configured in the session options, or a new scratch lake if no root is set.

    ``inputs`` maps zone names to tables to read instead. A scratch lake only replaces catalog tables from earlier
    scratch lakes. If any table belongs to a non-scratch lake, new tables are registered in ``<database>_scratch``.
    """
    root, database = spark.conf.get(ROOT_OPTION, None), spark.conf.get(
        DATABASE_OPTION, DEFAULT_DATABASE
    )
    if not root:
        root = scratch_folder(spark, "lake")
        if not all(
            is_scratch(path, "lake")
            for path in get_table_locations(spark, database, ZONE_TABLES.values())
        ):
            database = f"{database}_scratch"
    lake = Lake(spark, root, database)
    lake.zones |= {name: scratch_lake(spark, **inputs)[name] for name in inputs}
    return lake
