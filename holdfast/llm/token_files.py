"""ORC storage for token ids, supporting parallel reads for training and lookups by document.

``tokens/`` has one row per document, sorted by ascending doc_id within and across files. Token ids are stored in an
integer column, which ORC run-length encodes. Stripes can be read independently, and their statistics, row indexes and
Bloom filters on doc_id enable data skipping. Each row stores its offset within its shard. ``shards/`` is written last
and stores each shard's start offset in the global token stream.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from holdfast.llm.documents import doc_id, text_or_empty
from holdfast.llm.runtime import Columns, map_partitions, slice_batches
from holdfast.llm.tokenizing import ENCODE_BYTES, Vocabulary

STRIPE_BYTES = 16 * 1024 * 1024

_ROW_INDEX_STRIDE = 1_000
_ENCODED_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Encode each row with the ``Vocabulary`` loaded from ``tokenizer``, append ``end_id``, and write to a new folder.

    Null and empty texts encode to just ``end_id``. Null ids sort first. Rows with duplicate ids are all written, as
    required for mixed corpora, in an order determined by their texts. Long texts are encoded in full, and other columns
    are dropped. Empty input produces a folder that reads back as an empty DataFrame.
    """
    spark = documents.sparkSession
    texts = documents.select(
        doc_id(), text_or_empty(), spark_partition_id().alias("origin")
    )
    # The secondary sort keys let a skewed doc_id spread across multiple shards.
    ordered = texts.orderBy("doc_id", xxhash64("text"), "origin").drop("origin")
    encoded = map_partitions(
        ordered,
        partial(_encode_shard, Vocabulary(spark, tokenizer), end_id),
        _ENCODED_SCHEMA,
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": _ROW_INDEX_STRIDE,
        "orc.row.index.stride": _ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded.withColumn("shard", spark_partition_id()).write.options(**options).orc(
        f"{folder}/tokens"
    )

    # With one row per write task, this table is small enough for an unpartitioned window and a broadcast join.
    shard_sizes = (
        _read_encoded_rows(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read doc_id, start (global token offset), n_tokens and ids. Filters on doc_id are pushed down to ORC."""
    shards = spark.read.schema("shard int, shard_start long").orc(f"{folder}/shards")
    start = (col("shard_start") + col("offset")).alias("start")
    return (
        _read_encoded_rows(spark, folder)
        .join(broadcast(shards), "shard")
        .select("doc_id", start, "n_tokens", "ids")
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` in ``read_token_files`` output with ``ids_crc32``, computed over little-endian 32-bit ids."""
    return map_partitions(
        tokens,
        _compute_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def _read_encoded_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").orc(f"{folder}/tokens")


def _encode_shard(
    vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    base_offset = 0
    for batch in slice_batches(batches, "text", ENCODE_BYTES):
        ids, offsets = vocabulary.encoder().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield batch["doc_id"], base_offset + offsets[:-1], np.diff(
            offsets
        ), pa.ListArray.from_arrays(offsets, ids)
        base_offset += len(ids)


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(batch["ids"].offsets.to_pylist())
        ]
        yield batch["doc_id"], batch["start"], batch["n_tokens"], checksums
