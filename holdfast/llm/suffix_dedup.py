"""Exact substring deduplication of a corpus using a distributed sparse suffix array.

A window is a substring of the minimum match length. Each window has a content-defined anchor, so equal windows have
their anchors at the same offset, and about 70 consecutive windows share an anchor. Only suffixes starting at anchors
are sorted, each with the surrounding context that its windows span. A window is a duplicate if and only if another
suffix matches its suffix in both directions across the whole window. The steps are:

1. Hash each suffix's seed (its leading bytes) and prune suffixes with a unique hash before extracting them.
2. Range-partition the rest by seed into balanced buckets using sampled bounds, splitting hot seeds if necessary.
3. Sort each bucket with multikey quicksort and find duplicate windows from the longest common prefix (LCP) lengths.
4. A bucket's first and last seeds may extend into adjacent buckets. Compare their distinct windows across buckets by
   repeating steps 2 and 3 with longer seeds, until the seed covers the whole window and equal seeds imply duplicates.

Hashes are only used to select and prune suffixes. Every removed span is verified by byte-for-byte comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from holdfast.concurrency import estimate_num_tasks
from holdfast.llm.arrays import to_flat_bytes
from holdfast.llm.documents import (
    byte_chunks,
    doc_id,
    pack_rows,
    text_digest,
    unpack_rows,
    text_or_empty,
)
from holdfast.llm.runtime import Columns, Workspace, map_partitions, slice_batches
from holdfast.llm.suffix_sorting import (
    SortedStrings,
    find_anchored_runs,
    multikey_quicksort,
)
from holdfast.sources.scratch import materialize

MIN_BYTES = 200
BUCKET_SUFFIXES = 80_000

_FRAGMENT_BYTES = 128 * 1024
_SUFFIXES_SCHEMA = "digest binary, start long, end long, lead long, context binary"
_BUCKET_RESULT_SCHEMA = "digest binary, start long, end long, fragment binary"


def find_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Return each row's doc_id, n_bytes, maximal ``spans`` (start, end) to remove, and remaining bytes (``kept``).

    Texts are compared as UTF-8 bytes, with null treated as empty. A byte is removed if it lies in a substring of length
    ``min_bytes`` that also occurs elsewhere in the input, in the same or another document, including overlapping
    matches. Every occurrence is removed, so no copy of a duplicated text is retained. Matches never span documents, and
    texts shorter than ``min_bytes`` are unchanged. Long texts are searched in full. Ids and other columns do not affect
    matching. Empty input produces empty output.
    """
    deduped = _remove_repeated_spans(
        documents.select(doc_id(), "text"), min_bytes, bucket_suffixes
    )
    return deduped.select(
        "row.doc_id", length("bytes").cast("long").alias("n_bytes"), "spans", "kept"
    )


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Return all documents with the spans found by ``find_repeated_passages`` removed from their text.

    Null texts stay null. Partial UTF-8 characters left at a span boundary are replaced with U+FFFD.
    """
    text = when(
        col("row.text").isNotNull(), make_valid_utf8(col("kept").cast("string"))
    )
    deduped = _remove_repeated_spans(documents, min_bytes, bucket_suffixes)
    return unpack_rows(deduped.withColumn("row", col("row").withField("text", text)))


def _remove_repeated_spans(
    documents: DataFrame, window: int, bucket_suffixes: int
) -> DataFrame:
    if min(window, bucket_suffixes) < 1:
        raise ValueError("min_bytes and bucket_suffixes must be positive")
    digest = substring(text_digest(), 1, 16).alias("digest")
    texts = documents.select(
        digest, doc_id(), text_or_empty().cast("binary").alias("text")
    )
    with Workspace(documents.sparkSession, "suffixes") as workspace:
        spans = materialize(
            _merge_spans(_find_repeats(texts, window, bucket_suffixes, workspace))
        )

    joined = pack_rows(documents, digest).join(spans.hint("merge"), "digest", "left")
    with_spans = joined.select(
        "row",
        coalesce("row.text", lit("")).cast("binary").alias("bytes"),
        coalesce("spans", array()).alias("spans"),
    )
    retained_segments = zip_with(
        array_prepend("spans.end", lit(0).cast("long")),
        array_append("spans.start", length("bytes").cast("long")),
        lambda start, end: substring(
            "bytes", (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string"),
    )
    return with_spans.withColumn(
        "kept", array_join(retained_segments, "").cast("binary")
    )


def _find_repeats(
    texts: DataFrame, window: int, bucket_suffixes: int, workspace: Workspace
) -> DataFrame:
    """Return (digest, start, end) spans whose union covers exactly the duplicate windows."""
    seed_lengths = sorted(
        {math.ceil(window * fraction) for fraction in (0.32, 0.92, 1)}
    )
    fragments = _with_unique_seeds(
        _split_into_fragments(texts, window), window, seed_lengths[0], workspace
    )
    span_dfs = []
    for seed in seed_lengths:
        suffixes = map_partitions(
            fragments, partial(_extract_suffixes, window, seed), _SUFFIXES_SCHEMA
        )
        suffixes = workspace.store(
            suffixes.withColumn("serial", monotonically_increasing_id())
        )
        workspace.release_shuffles()

        n_suffixes = suffixes.count()
        n_buckets = max(
            math.ceil(n_suffixes / bucket_suffixes),
            estimate_num_tasks(texts.sparkSession, n_suffixes),
        )
        seed_key = substring("context", (col("lead") + 1).cast("int"), seed)
        buckets = suffixes.repartitionByRange(
            n_buckets, seed_key, xxhash64("context"), "serial"
        )
        bucket_results = map_partitions(
            buckets, partial(_sort_bucket, window, seed), _BUCKET_RESULT_SCHEMA
        )
        bucket_results = workspace.store(
            bucket_results.withColumn("bucket", spark_partition_id())
        )

        span_dfs.append(bucket_results.filter(col("end").isNotNull()))
        fragments = bucket_results.filter(col("end").isNull())
        if fragments.agg(F.min("bucket").eqNullSafe(F.max("bucket"))).collect()[0][0]:
            break
    else:
        # Only the first and last window of each bucket remain to be compared.
        with_counts = fragments.withColumn(
            "n_buckets", count("*").over(Window.partitionBy("fragment"))
        )
        span_dfs.append(
            with_counts.filter("n_buckets > 1").withColumn("end", col("start") + window)
        )
    workspace.release_shuffles()
    return reduce(
        DataFrame.union, (df.select("digest", "start", "end") for df in span_dfs)
    )


def _split_into_fragments(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping fragments of bounded size so that each window lies in exactly one fragment."""
    chunks = posexplode(byte_chunks("text", _FRAGMENT_BYTES, window - 1)).alias(
        "part", "fragment"
    )
    return (
        texts.filter(length("text") >= window)
        .select("digest", "doc_id", chunks)
        .select(
            xxhash64("doc_id", "part", "fragment").alias("fragment_id"),
            "digest",
            (col("part").cast("long") * _FRAGMENT_BYTES).alias("start"),
            "fragment",
        )
    )


def _with_unique_seeds(
    fragments: DataFrame, window: int, seed: int, workspace: Workspace
) -> DataFrame:
    """Add a ``lone`` column listing each fragment's seed hashes that occur only once in the corpus."""
    seed_hashes = map_partitions(
        fragments.select("fragment_id", "fragment"),
        partial(_hash_seeds, window, seed),
        "fragment_id long, hash long",
    )
    counts = seed_hashes.groupBy("hash").agg(
        count("*").alias("n"), F.max("fragment_id").alias("fragment_id")
    )
    singletons = workspace.store(
        counts.filter("n = 1")
        .groupBy("fragment_id")
        .agg(collect_list("hash").alias("lone"))
    )
    workspace.release_shuffles()
    return fragments.join(singletons, "fragment_id", "left")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans per digest. With starts and ends sorted separately, a start past the previous end marks a gap."""
    grouped = spans.groupBy("digest").agg(
        collect_set(struct("start", "end")).alias("found")
    )
    sorted_bounds = grouped.select(
        "digest",
        *[sort_array(f"found.{name}").alias(name) for name in ("start", "end")],
    )
    starts = F.filter("start", lambda start, i: (i == 0) | (start > get("end", i - 1)))
    ends = F.filter(
        "end", lambda end, i: (i == size("end") - 1) | (get("start", i + 1) > end)
    )
    merged_spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return sorted_bounds.select("digest", merged_spans.alias("spans"))


def _hash_seeds(
    window: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "fragment", _FRAGMENT_BYTES):
        runs = find_anchored_runs(*to_flat_bytes(batch["fragment"]), window, seed)
        yield batch["fragment_id"].take(runs.text), runs.seed_hash.view(np.int64)


def _extract_suffixes(
    window: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one row per run of windows, with its bytes in ``context`` and the anchor's offset into them in ``lead``."""
    for batch in slice_batches(batches, "fragment", _FRAGMENT_BYTES):
        data, offsets = to_flat_bytes(batch["fragment"])
        runs = find_anchored_runs(data, offsets, window, seed)
        singleton_hashes = (
            batch["lone"].flatten().to_numpy() if "lone" in batch.schema.names else []
        )
        is_candidate = ~np.isin(runs.seed_hash.view(np.int64), singleton_hashes)
        if not is_candidate.any():
            continue
        rows, start, anchor, end, _ = (values[is_candidate] for values in runs)
        content = data.tobytes()
        contexts = pa.array(
            [content[low:high] for low, high in zip(start.tolist(), end.tolist())]
        )

        # Periodic text produces consecutive identical contexts. Collapse them into one row spanning all of them.
        same_context = pc.equal(contexts[1:], contexts[:-1]).to_numpy(
            zero_copy_only=False
        )
        first_idx = np.flatnonzero(
            np.append(
                True,
                ~(same_context & (rows[1:] == rows[:-1]) & (start[1:] <= end[:-1])),
            )
        )
        last_idx = np.append(first_idx[1:], len(rows)) - 1
        shift = (batch["start"].to_numpy() - offsets[:-1])[rows[first_idx]]
        digests = batch["digest"].take(rows[first_idx])
        anchor_offsets = (anchor - start)[first_idx]
        yield digests, start[first_idx] + shift, end[
            last_idx
        ] + shift, anchor_offsets, contexts.take(first_idx)


def _sort_bucket(
    window: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Sort a bucket and yield its duplicate spans (``end`` set) and boundary fragments (``fragment`` set)."""
    if not (batch_list := list(batches)):
        return
    bucket = pa.concat_batches(batch_list)
    batch_list.clear()
    data, offsets = to_flat_bytes(bucket["context"])
    start, end, lead = (bucket[name].to_numpy() for name in ("start", "end", "lead"))
    anchors = offsets[:-1] + lead
    tail = np.diff(offsets) - lead
    forward = multikey_quicksort(data, anchors, tail)
    backward = multikey_quicksort(data[::-1], len(data) - anchors, lead)

    _, distinct_rows, inverse, counts = np.unique(
        forward.rank * len(bucket) + backward.rank,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    duplicates = np.flatnonzero((counts[inverse] > 1) | (end - start > lead + tail))
    yield bucket["digest"].take(duplicates), start[duplicates], end[
        duplicates
    ], pa.nulls(len(duplicates), pa.binary())

    is_duplicate, is_canonical = _compare_windows(
        forward, backward, distinct_rows, lead, tail, window
    )
    is_duplicate[counts > 1] = False
    edge_rows, edge_offsets = np.nonzero(
        np.diff(is_duplicate, prepend=False, append=False)
    )
    rows = distinct_rows[edge_rows[::2]]
    spans = (
        start[rows] + edge_offsets[::2],
        start[rows] + edge_offsets[1::2] + window - 1,
    )
    yield bucket["digest"].take(rows), *spans, pa.nulls(len(rows), pa.binary())

    seed_groups = forward.groups(seed)
    is_boundary = np.isin(
        seed_groups[forward.rank[distinct_rows]], seed_groups[[0, -1]]
    ) & is_canonical.any(axis=1)
    rows, is_canonical = distinct_rows[is_boundary], is_canonical[is_boundary]
    first = is_canonical.argmax(axis=1)
    last = is_canonical.shape[1] - 1 - is_canonical[:, ::-1].argmax(axis=1)
    fragments = [
        data[low:high].tobytes()
        for low, high in zip(offsets[rows] + first, offsets[rows] + last + window)
    ]
    yield bucket["digest"].take(rows), start[rows] + first, pa.nulls(
        len(rows), pa.int64()
    ), fragments


def _compare_windows(
    forward: SortedStrings,
    backward: SortedStrings,
    rows: np.ndarray,
    lead: np.ndarray,
    tail: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two (row, window) masks: windows that also occur in another row, and one canonical copy of each window."""
    lead = lead[rows]
    tail = tail[rows]
    fwd_rank = forward.rank[rows]
    bwd_rank = backward.rank[rows]
    is_duplicate, is_canonical = np.zeros((2, len(rows), lead.max() + 1), bool)
    for offset in range(lead.max() + 1):
        eligible = np.flatnonzero((lead >= offset) & (tail >= window - offset))
        keys = (
            forward.groups(window - offset)[fwd_rank[eligible]] << 32
            | backward.groups(offset)[bwd_rank[eligible]]
        )
        _, first_idx, inverse, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_duplicate[eligible, lead[eligible] - offset] = counts[inverse] > 1
        is_canonical[eligible[first_idx], lead[eligible[first_idx]] - offset] = True
    return is_duplicate, is_canonical
