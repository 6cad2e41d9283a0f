"""Exact token counts for texts of any length, using overlap resynchronisation.

Texts longer than one chunk are split into overlapping chunks, which are encoded with offsets across the cluster. Tokens
near a chunk edge may be wrong, so adjacent chunks are spliced at a stable boundary: a position away from both edges
where both chunks start a pre-token with the same ids. This makes the splice exact. The left chunk is correct up to the
boundary because pre-tokenizers scan left to right. The right chunk is correct from the boundary on because
pre-tokenizers keep no state between pre-tokens and the model encodes each one independently. If an overlap has no
stable boundary, for example inside a very long word, the text is retried with a larger overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    every,
    get,
    lead,
    length,
    lit,
    map_keys,
    monotonically_increasing_id,
    posexplode,
    when,
)

from holdfast.concurrency import get_parallelism
from holdfast.llm.documents import byte_chunks, doc_id, text_or_empty
from holdfast.llm.runtime import Columns, Workspace, map_partitions, slice_batches
from holdfast.llm.tokenizing import ENCODE_BYTES, Vocabulary
from holdfast.sources.scratch import materialize

CHUNK_BYTES = 64 * 1024
OVERLAP_BYTES = 512

_OVERLAP_GROWTH_FACTOR = 8
_CHUNK_SUMMARY_SCHEMA = "row_no long, chunk_no int, n_tokens long, head map<string, long>, tail map<string, long>"


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Return each row's doc_id, n_bytes, n_tokens and the ``overlap_bytes`` that aligned its chunks (0 if unchunked).

    ``tokenizer`` is a ``Vocabulary`` file name or path. Counts match encoding the whole text with ``tokenizers``
    without adding special tokens. Null and empty texts have zero tokens. Rows with null or duplicate ids are counted
    independently. Other columns are ignored. Empty input produces empty output.
    """
    if min(chunk_bytes, overlap_bytes) < 1:
        raise ValueError("chunk_bytes and overlap_bytes must be positive")
    vocabulary = Vocabulary(documents.sparkSession, tokenizer)
    texts = documents.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    texts = texts.withColumn("n_bytes", length("text").cast("long"))
    is_long = col("n_bytes") > chunk_bytes + overlap_bytes
    unchunked_counts = map_partitions(
        texts.filter(~is_long),
        partial(_count_unchunked, vocabulary),
        "doc_id long, n_bytes long, n_tokens long",
    )
    count_dfs = [unchunked_counts.withColumn("overlap_bytes", lit(0))]

    with Workspace(documents.sparkSession, "token-counts") as workspace:
        pending = workspace.store(
            texts.filter(is_long).withColumn("row_no", monotonically_increasing_id())
        )
        while not pending.isEmpty():
            counts = workspace.store(
                _count_chunked(
                    pending, vocabulary, max(chunk_bytes, overlap_bytes), overlap_bytes
                )
            )
            aligned = pending.join(counts.filter("aligned"), "row_no").select(
                "doc_id", "n_bytes", "n_tokens"
            )
            count_dfs.append(
                materialize(aligned.withColumn("overlap_bytes", lit(overlap_bytes)))
            )
            unaligned = counts.filter("NOT aligned")
            if unaligned.isEmpty():
                break
            pending = workspace.store(pending.join(unaligned, "row_no", "left_semi"))
            overlap_bytes *= _OVERLAP_GROWTH_FACTOR
    return reduce(DataFrame.unionByName, count_dfs)


def _count_unchunked(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text", ENCODE_BYTES):
        yield batch["doc_id"], batch["n_bytes"], vocabulary.encoder().count(
            batch["text"]
        )


def _count_chunked(
    texts: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    """Count tokens per row_no from overlapping chunks. ``n_tokens`` is valid only if all chunks are ``aligned``."""
    chunks = texts.select(
        "row_no",
        posexplode(byte_chunks("text", stride, overlap)).alias("chunk_no", "chunk"),
    )
    repartitioned = chunks.repartition(
        get_parallelism(texts.sparkSession), "row_no", "chunk_no"
    )
    encoded = map_partitions(
        repartitioned,
        partial(_encode_chunks, vocabulary, stride, overlap),
        _CHUNK_SUMMARY_SCHEMA,
    )

    paired = encoded.withColumn(
        "next_head", lead("head").over(Window.partitionBy("row_no").orderBy("chunk_no"))
    )
    tail = col("tail")
    next_head = col("next_head")
    boundary = get(array_intersect(map_keys(tail), map_keys(next_head)), 0)
    # Count this chunk's tokens before the boundary, minus the next chunk's, to avoid double-counting the overlap.
    delta = when(next_head.isNull(), col("n_tokens")).otherwise(
        tail[boundary] - next_head[boundary]
    )
    return paired.groupBy("row_no").agg(
        F.sum(delta).alias("n_tokens"), every(delta.isNotNull()).alias("aligned")
    )


def _encode_chunks(
    vocabulary: Vocabulary, stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "chunk"):
        summaries = [
            _summarise_chunk(vocabulary, chunk, stride, overlap)
            for chunk in batch["chunk"].to_pylist()
        ]
        yield batch["row_no"], batch["chunk_no"], *zip(*summaries)


def _summarise_chunk(
    vocabulary: Vocabulary, chunk: bytes, stride: int, overlap: int
) -> tuple[int, dict, dict]:
    """Return a chunk's token count and, for each overlap, a map from candidate boundary to preceding token count."""
    tokenizer = vocabulary.encoder().tokenizer
    # A chunk edge may split a UTF-8 character (dropped on decode) or a special token, hence the margin.
    encoding = tokenizer.encode(chunk.decode(errors="ignore"), add_special_tokens=False)
    margin = 4 + max(
        (len(token.content) for token in tokenizer.get_added_tokens_decoder().values()),
        default=0,
    )
    ids, offsets = encoding.ids, encoding.offsets
    pretoken_starts = np.flatnonzero(
        np.diff(np.array(encoding.word_ids, np.int64), prepend=-1)
    ).tolist()
    is_char_start = np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80

    def find_boundaries(start_byte: int) -> dict[str, int]:
        low, high = (
            int(is_char_start[:end].sum()) for end in (start_byte, start_byte + overlap)
        )
        return {
            f"{offsets[start][0] - low}:{ids[start:end]}": start
            for start, end, next_end in zip(
                pretoken_starts, pretoken_starts[1:], pretoken_starts[2:]
            )
            if low + margin <= offsets[start][0]
            and offsets[next_end][0] <= high - margin
        }

    return len(ids), find_boundaries(0), find_boundaries(stride)
