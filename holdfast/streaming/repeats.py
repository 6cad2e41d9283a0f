"""Streaming deduplication with no limit on how late a duplicate can arrive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex

from holdfast.operators.joins import LookupTable, file_path, split_by_files
from holdfast.sources.scratch import materialize

ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def find_new_rows(
    batch_df: DataFrame, target_df: DataFrame, lookup_keys: Sequence[str]
) -> DataFrame:
    """Return the distinct batch rows that are not in the target table. No separate state store is needed.

    A scan of only the ``lookup_keys`` columns prunes the table to files that may contain duplicates. Rows in those
    files are compared by SHA-256 fingerprint, so full target rows are never shuffled.
    """
    incoming_df = materialize(batch_df.distinct())
    key_lookup = LookupTable(incoming_df.select(*lookup_keys).distinct(), lookup_keys)
    pruned_df, _ = split_by_files(
        target_df,
        key_lookup.join(target_df.select(*lookup_keys, file_path()), "left_semi"),
    )
    aligned_df = pruned_df.unionByName(incoming_df.limit(0), allowMissingColumns=True)
    fingerprints_df = aligned_df.select(_fingerprint(incoming_df).alias("_fingerprint"))
    return incoming_df.join(
        fingerprints_df, _fingerprint(incoming_df) == col("_fingerprint"), "left_anti"
    )


def _fingerprint(df: DataFrame) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so that both hash to the same value.
    values = [
        (col(name) + 0.0 if dtype == "double" else col(name)).alias(name)
        for name, dtype in df.dtypes
    ]
    return unhex(sha2(to_json(struct(*values)), 256))


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key_columns``, keeping the first row for each key.

    There is no watermark, because duplicates can arrive at any time. The state store retains every key, so start
    the query with ``ROCKSDB_STATE_OPTIONS``. Streaming deduplication shuffles all copies of a row to one task, so
    exact duplicates are first dropped locally within each Arrow batch to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )
