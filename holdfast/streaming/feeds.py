"""Streaming file sources, and sinks that write streams to lake zones."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from holdfast.session import default_options
from holdfast.sources import csv, files
from holdfast.sources.zones import Zone, track_and_prune_paths

# By default Spark silently ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a landing directory or a single file.

    A job processes all available files in micro-batches of at most ``files_per_batch`` and then returns. With
    an ``interval`` such as ``"1 minute"`` it keeps polling instead. Both modes resume from the checkpoint.
    ``line_breaks`` enables multiline CSV, in which case each file is read by a single task.
    """

    path: str
    format: str = "parquet"
    files_per_batch: int = 1_000
    interval: str | None = None
    line_breaks: bool = False

    def open(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the feed as a streaming DataFrame with the given schema."""
        path = self.path
        if files.is_file(spark, path):
            # The file source only accepts directories and glob patterns.
            parent_dir, _, file_name = files.qualify_path(spark, path).rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        options = csv.read_options(self.line_breaks) if self.format == "csv" else {}
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE, **options
        )
        return reader.load(path, self.format, schema)

    def checkpoint(self, zone: Zone) -> str:
        """Return this feed's checkpoint location in a zone. It is preserved when batch jobs publish to the zone."""
        feed_id = hashlib.sha256(
            files.qualify_path(zone.spark, self.path).encode()
        ).hexdigest()[:16]
        return f"{zone.path}/_checkpoints/{feed_id}"

    def run(
        self,
        writer: DataStreamWriter,
        zone: Zone,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Process the backlog, and keep polling if an interval is set. Session ``options`` apply to this query only."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A streaming query copies the session configuration when it starts.
        with default_options(zone.spark, options or {}):
            query = (
                writer.option("checkpointLocation", self.checkpoint(zone))
                .trigger(**trigger)
                .start()
            )
        query.awaitTermination()


def refresh_zone(
    feed: Feed, agg_df: DataFrame, zone: Zone, options: Mapping[str, str] | None = None
) -> None:
    """Republish a streaming aggregate after every micro-batch. Replaying a batch is idempotent."""
    writer = agg_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: zone.replace(batch_df)
    )
    feed.run(writer, zone, options)


def append_to_zone(
    feed: Feed,
    stream_df: DataFrame,
    zone: Zone,
    batch_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Apply ``batch_filter`` to each micro-batch and append the result to a zone, exactly once.

    Each batch is first staged in full under its batch id, and its files are then moved one by one into the zone's
    current version. If the batch is replayed after a restart, only the files still in staging are moved, so rows
    that a batch job has since overwritten are not reinserted.
    """
    staging_paths: list[files.OwnFolder] = []

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_zone = Zone(zone.spark, f"{feed.checkpoint(zone)}/batches/{batch_id}")
        if not files.exists(zone.spark, staging_zone.path):
            track_and_prune_paths(
                staging_paths, files.OwnFolder(zone.spark, staging_zone.path)
            )
        if not staging_zone.published():
            staging_zone.replace(batch_filter(batch_df))
        if not zone.published():
            zone.replace(zone.read() if zone.exists() else batch_df.limit(0))
        staging_dir = staging_zone.current()
        version_dir = zone.current()
        for name in filter(files.is_data, files.list_folder(zone.spark, staging_dir)):
            files.move(zone.spark, f"{staging_dir}/{name}", f"{version_dir}/{name}")
        zone.publish(version_dir, stream_df.schema)

    feed.run(stream_df.writeStream.foreachBatch(append_batch), zone)
