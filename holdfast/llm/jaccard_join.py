"""Jaccard similarity self-join on word shingles, with Bayesian pruning (Satuluri and Parthasarathy, 2012).

1. Deduplicate identical texts, keeping one MinHash signature per distinct text.
2. Assign texts that match on a signature band to the same LSH bucket. Large buckets are split into blocks, and each
   pair of blocks forms a tile of bounded size. A candidate pair belongs to one tile only, in its first matching band.
3. Compare each candidate pair's MinHash values incrementally. Prune the pair as soon as the posterior probability that
   it meets the threshold falls below the tolerance.
4. Fetch the full text only for the remaining candidates, and verify their exact similarity within each tile.
5. Emit per-text link counts and a spanning forest from each tile, then merge the forests into clusters.

Candidate pairs are never shuffled. A large group of near duplicates would still need quadratically many comparisons, so
its texts are first compared with the most central one. Jaccard distance is a metric, so texts within half the maximum
distance of the centre form a clique, whose links can be counted without pairwise comparison. Only pairs with at least
one text outside the clique are compared in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from holdfast.concurrency import get_parallelism
from holdfast.llm.arrays import (
    from_flat_bytes,
    to_flat_bytes,
    concat_ranges,
    slices_by_weight,
)
from holdfast.llm.components import connected_components
from holdfast.llm.documents import (
    doc_id,
    filter_kept_documents,
    text_digest,
    text_or_empty,
)
from holdfast.llm.runtime import Columns, Workspace, map_partitions, slice_batches
from holdfast.llm.shingles import exact_jaccard_similarities, minhash_signatures
from holdfast.operators.joins import LookupTable
from holdfast.sources.scratch import materialize

# Each band holds four 16-bit hashes, so it fits in one 64-bit word.
_BAND_HASHES, _BAND_BYTES = 4, 8
_MIN_SHARED_BANDS = 4
_HASHES_PER_LOOK = 32
_PAIRS_AT_ONCE = 65_536
_TILE = ["band", "bucket", "low_block", "high_block"]
_SEAT = "band int, bucket long, low_block int, high_block int, block int, node long, clique long"


def _binomial_cdf(n: int, p: float) -> np.ndarray:
    """Return the probability of at most k successes, for k = 0, 1, ..., n."""
    k, p = np.arange(n + 1), min(p, 1 - 1e-15)
    log_coeffs = np.array(
        [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) for i in k]
    )
    return np.cumsum(np.exp(log_coeffs + k * math.log(p) + (n - k) * math.log1p(-p)))


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold, false negative bounds and block size limits for the join.

    For a pair exactly at the threshold, LSH banding misses it with probability at most ``miss_rate``, and pruning drops
    it with probability on the order of ``tolerance``. Both fall steeply as similarity increases. Pairs below the
    threshold are never linked.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-7
    tolerance: float = 1e-9
    block_texts: int = 1_024
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and 0 <= self.tolerance < 1
        ):
            raise ValueError(
                "threshold, miss_rate and tolerance must lie between 0 and 1"
            )
        if min(self.shingle_words, self.block_texts, self.block_shingles) < 1:
            raise ValueError("shingles and blocks must not be empty")

    @cached_property
    def n_hashes(self) -> int:
        """Minimum signature length at which similar texts share enough bands to satisfy ``miss_rate``."""
        band_match_prob = self.threshold**_BAND_HASHES
        return next(
            n
            for n in count(_HASHES_PER_LOOK, _HASHES_PER_LOOK)
            if _binomial_cdf(n // _BAND_HASHES, band_match_prob)[_MIN_SHARED_BANDS - 1]
            <= self.miss_rate
        )

    @cached_property
    def min_matches(self) -> dict[int, int]:
        """Minimum number of matches a pair needs to pass pruning, keyed by the number of hashes compared.

        Under a uniform prior, m matches out of n give the similarity a Beta(m + 1, n - m + 1) posterior. Its mass above
        the threshold t equals the probability of at most m successes in n + 1 trials with success probability t.
        """
        sizes = range(_HASHES_PER_LOOK, self.n_hashes + 1, _HASHES_PER_LOOK)
        return {
            n: min(
                int(
                    np.searchsorted(
                        _binomial_cdf(n + 1, self.threshold), self.tolerance
                    )
                ),
                n,
            )
            for n in sizes
        }


def cluster_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicate documents and return doc_id, class_id, n_links and kept for each row.

    Two rows are linked if the Jaccard similarity of their shingle sets meets the threshold. ``n_links`` counts a row's
    links to other rows, including exact duplicates. A cluster is a connected component, and ``class_id`` is its
    smallest document ID. The row with that ID is marked ``kept``. Null IDs sort last, ties are broken by text digest,
    and only one is kept among duplicate rows.

    Null, empty and blank texts are duplicates of each other. A text shorter than one shingle links only to texts with
    the same words. Long texts are not truncated, extra columns are ignored, and empty input returns an empty result.
    """
    return _compute_dedup_decisions(documents, settings).drop("digest")


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the document that ``cluster_near_duplicates`` keeps for each cluster, with all its columns."""
    return filter_kept_documents(
        documents, _compute_dedup_decisions(documents, settings)
    )


def _compute_dedup_decisions(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    documents = documents.select(doc_id(), text_or_empty())
    with Workspace(documents.sparkSession, "jaccard") as workspace:
        signatures = map_partitions(
            documents.withColumn("digest", text_digest()),
            partial(_compute_signatures, settings),
            "doc_id long, digest binary, signature binary, n_shingles long",
        )
        rows = workspace.store(
            signatures.withColumn("row_no", monotonically_increasing_id())
        )
        n_rows = rows.count()
        texts = workspace.store(
            rows.groupBy("digest").agg(
                coalesce(min_by("row_no", "doc_id"), F.min("row_no")).alias("node"),
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                first("n_shingles").alias("n_shingles"),
                first("signature").alias("signature"),
            ),
            n_rows,
        )
        members = _find_bucket_members(texts, n_rows, settings, workspace)
        seats, clique_links = _assign_tiles(
            members, texts, documents, settings, workspace
        )
        candidates = workspace.store(
            map_partitions(_by_tile(seats), partial(_prune_candidates, settings), _SEAT)
        )
        workspace.release_shuffles()

        with_texts = candidates.join(
            _fetch_node_texts(candidates, texts, documents, workspace), "node"
        )
        verified = map_partitions(
            _by_tile(with_texts),
            partial(_verify_candidates, settings),
            "node long, other long, links long",
        )
        links = workspace.store(verified).union(clique_links)
        workspace.release_shuffles()
        return materialize(_assign_clusters(rows, texts, links, workspace))


def _assign_lsh_buckets(texts: DataFrame, bands: Column | str) -> DataFrame:
    """Explode to one row per text and band, and hash the band's signature values into a ``bucket``."""
    band_values = substring("signature", col("band") * _BAND_BYTES + 1, _BAND_BYTES)
    return texts.withColumn("band", explode(bands)).withColumn(
        "bucket", xxhash64("band", band_values)
    )


def _n_blocks(settings: JoinSettings, condition: Column) -> Column:
    """Return the number of blocks needed for the bucket members that match ``condition``."""
    n_texts = count_if(condition)
    n_shingles = F.sum(when(condition, col("n_shingles")))
    load_factor = greatest(
        n_texts / settings.block_texts, n_shingles / settings.block_shingles
    )
    return least(ceil(load_factor), n_texts).cast("int")


def _find_bucket_members(
    texts: DataFrame, n_rows: int, settings: JoinSettings, workspace: Workspace
) -> DataFrame:
    """Return the texts that share enough LSH bands with other texts to be candidates.

    A shared band is listed in ``roomy`` if its bucket fits in one block, and in ``crowded`` otherwise. Requiring
    several shared bands keeps texts that only share boilerplate out of the skewed buckets that boilerplate creates.
    """
    n_bands = settings.n_hashes // _BAND_HASHES
    banded = _assign_lsh_buckets(texts, lit(list(range(n_bands))))
    is_skewed = (_n_blocks(settings, lit(True)) > 1).alias("is_crowded")
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("size"), is_skewed)
    shared_buckets = workspace.store(buckets.filter("size > 1"), n_rows * n_bands)
    shared_bands = (
        banded.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            collect_list(when(~col("is_crowded"), col("band"))).alias("roomy"),
            collect_list(when(col("is_crowded"), col("band"))).alias("crowded"),
            F.sum("size").alias("n_mates"),
        )
    )
    candidates = shared_bands.filter(
        size("roomy") + size("crowded") >= _MIN_SHARED_BANDS
    )
    return workspace.store(
        candidates.join(texts.select("node", "n_shingles", "signature"), "node"), n_rows
    )


def _assign_tiles(
    members: DataFrame,
    texts: DataFrame,
    documents: DataFrame,
    settings: JoinSettings,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Return the tile assignments (``seats``, one row per bucket member and tile) and the links within cliques."""
    # Texts outside any clique get a unique negative clique ID.
    singleton_id = -1 - col("node")
    skewed = members.filter(size("crowded") > 0)
    n_memberships = skewed.agg(F.sum(size("crowded"))).collect()[0][0]
    if not n_memberships:
        empty_links = members.select("node", "node", "node").limit(0)
        return (
            _tile_small_buckets(members.withColumn("clique", singleton_id)),
            empty_links,
        )

    # Use the total size of a text's shared buckets as a proxy for its centrality.
    store = partial(workspace.store, made_from=n_memberships)
    memberships = _assign_lsh_buckets(skewed, "crowded")
    centres = store(
        memberships.groupBy("bucket").agg(
            F.max(struct("n_mates", "node")).alias("centre")
        )
    )
    node_centres = (
        memberships.join(centres, "bucket")
        .groupBy("node")
        .agg(F.max("centre")["node"].alias("clique"))
    )
    cliques = store(
        _find_cliques(
            node_centres,
            _fetch_node_texts(skewed, texts, documents, workspace),
            settings,
        )
    )
    totals = store(cliques.groupBy("clique").agg(F.sum("copies").alias("total")))
    clique_links = cliques.join(totals, "clique").select(
        "node", "clique", col("total") - col("copies")
    )

    labelled = members.join(cliques.drop("copies"), "node", "left").withColumn(
        "clique", coalesce("clique", singleton_id)
    )
    return (
        _tile_small_buckets(labelled).union(
            _tile_skewed_buckets(labelled, centres, settings, store)
        ),
        clique_links,
    )


def _find_cliques(
    node_centres: DataFrame, node_texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return node, clique and copies for texts near their assigned centre. The clique ID is the centre's node ID."""
    centre_texts = node_texts.select("node", "text").toDF("clique", "centre")
    pairs = (
        node_texts.drop("signature")
        .join(node_centres, "node")
        .join(centre_texts, "clique")
    )
    return map_partitions(
        pairs,
        partial(_filter_near_centre, settings),
        "node long, clique long, copies long",
    )


def _tile_small_buckets(members: DataFrame) -> DataFrame:
    return _with_tile_keys(
        _assign_lsh_buckets(members, "roomy").withColumns(
            {"block": lit(0), "partner": lit(0)}
        )
    )


def _tile_skewed_buckets(
    members: DataFrame,
    centres: DataFrame,
    settings: JoinSettings,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split skewed buckets into blocks and pair the blocks into tiles.

    Inner blocks hold the clique of the bucket's centre. They are numbered last and paired only with outer blocks.
    """
    memberships = _assign_lsh_buckets(members, "crowded")
    is_inner = col("clique") == col("centre.node")
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    block_counts = (
        memberships.join(centres, "bucket")
        .groupBy("bucket", "centre")
        .agg(
            _n_blocks(settings, is_inner).alias("n_inner"),
            _n_blocks(settings, ~is_inner).alias("n_outer"),
        )
    )
    node_hash = xxhash64("node")
    block = (
        when(is_inner, n_outer + pmod(node_hash, n_inner))
        .otherwise(pmod(node_hash, n_outer))
        .cast("int")
    )
    partner_blocks = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    with_counts = memberships.join(store(block_counts.filter(n_outer > 0)), "bucket")
    return _with_tile_keys(
        with_counts.withColumn("block", block).withColumn(
            "partner", explode(partner_blocks)
        )
    )


def _with_tile_keys(seats: DataFrame) -> DataFrame:
    tile_keys = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return seats.withColumns(tile_keys).select(
        *_TILE, "block", "node", "clique", "signature"
    )


def _by_tile(seats: DataFrame) -> DataFrame:
    return seats.repartition(
        get_parallelism(seats.sparkSession), *_TILE
    ).sortWithinPartitions(*_TILE, "block", "node")


def _fetch_node_texts(
    nodes: DataFrame, texts: DataFrame, documents: DataFrame, workspace: Workspace
) -> DataFrame:
    """Look up the given nodes in ``documents`` and return node, copies, signature and text."""
    requested = workspace.store(
        texts.join(nodes.select("node").distinct(), "node", "left_semi"), texts.count()
    )
    store = partial(workspace.store, made_from=requested.count())
    matched = LookupTable(
        store(requested.select("doc_id").distinct()), ["doc_id"]
    ).join(documents, "left_semi")
    unique_texts = matched.select(text_digest(), "text").dropDuplicates(["digest"])
    return store(
        unique_texts.join(requested, "digest").select(
            "node", "copies", "signature", "text"
        )
    )


def _assign_clusters(
    rows: DataFrame, texts: DataFrame, links: DataFrame, workspace: Workspace
) -> DataFrame:
    roots = connected_components(links, workspace)
    store = partial(workspace.store, made_from=texts.count())
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = degrees.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    linked = store(linked.join(texts.select("node", "doc_id", "digest"), "node"))
    canonical = F.min(struct(isnull("doc_id"), "doc_id", "digest", "node"))
    canonical_docs = store(
        linked.groupBy("root").agg(
            canonical["doc_id"].alias("leading_id"),
            canonical["node"].alias("leading_row"),
        )
    )
    with_canonical = linked.drop("doc_id", "digest").join(canonical_docs, "root")
    clusters = texts.join(with_canonical, "node", "left").select(
        "digest",
        coalesce("leading_id", "doc_id").alias("class_id"),
        coalesce("leading_row", "node").alias("leading_row"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    kept = (col("row_no") == col("leading_row")).alias("kept")
    return rows.join(store(clusters), "digest").select(
        "doc_id", "class_id", "n_links", kept, "digest"
    )


def _compute_signatures(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        signatures, n_shingles = minhash_signatures(
            batch["text"], settings.shingle_words, settings.n_hashes
        )
        signature_bytes = from_flat_bytes(
            signatures, np.arange(len(signatures) + 1) * signatures[0].nbytes
        )
        yield batch["doc_id"], batch["digest"], signature_bytes, n_shingles


def _filter_near_centre(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        texts = pa.concat_arrays([batch["text"], batch["centre"]])
        indices = np.arange(len(batch))
        similarities = exact_jaccard_similarities(
            texts, settings.shingle_words, indices, indices + len(batch)
        )
        yield batch.select(["node", "clique", "copies"]).filter(
            similarities > (1 + settings.threshold) / 2
        ).columns


def _group_bounds(seats: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    key_changed = np.any([np.diff(seats[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.flatnonzero(np.concatenate(([True], key_changed, [True])))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _group_bounds(combined, _TILE)[-2]
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _iter_candidate_pairs(
    settings: JoinSettings, seats: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs that pass pruning, in chunks of bounded size."""
    raw = to_flat_bytes(seats["signature"])[0].reshape(len(seats), -1).copy()
    hashes = raw.view(np.uint16)
    band_values = raw.view(np.uint64).T.copy()
    bands = seats["band"].to_numpy()
    tile_ends, block_ends = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (
            _group_bounds(seats, _TILE),
            _group_bounds(seats, [*_TILE, "block"]),
        )
    )
    # In a single-block tile, pair each row with all later rows. In a two-block tile, cross join the blocks.
    indices = np.arange(len(seats))
    cliques = seats["clique"].to_numpy()
    starts = np.where(
        seats["low_block"].to_numpy() == seats["high_block"].to_numpy(),
        indices + 1,
        block_ends,
    )
    n_pairs = tile_ends - starts

    for chunk in slices_by_weight(n_pairs, _PAIRS_AT_ONCE):
        left = np.repeat(indices[chunk], n_pairs[chunk])
        right = concat_ranges(starts[chunk], n_pairs[chunk])
        mask = cliques[left] != cliques[right]
        left, right = left[mask], right[mask]
        for band in range(bands[chunk].max()):
            mask = (band_values[band][left] != band_values[band][right]) | (
                bands[left] <= band
            )
            left, right = left[mask], right[mask]
        matches = np.zeros(len(left), np.int64)
        for n_compared, min_matches in settings.min_matches.items():
            hash_slice = hashes[:, n_compared - _HASHES_PER_LOOK : n_compared]
            matches += np.count_nonzero(hash_slice[left] == hash_slice[right], axis=1)
            mask = matches >= min_matches
            left = left[mask]
            right = right[mask]
            matches = matches[mask]
        yield left, right


def _prune_candidates(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in _rebatch_by_tile(batches):
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _iter_candidate_pairs(settings, batch):
            is_candidate[left] = is_candidate[right] = True
        yield batch.drop_columns("signature").filter(is_candidate).columns


def _verify_candidates(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Verify candidate pairs by exact Jaccard similarity.

    For each linked text in a tile, yield its node, the smallest node connected to it in that tile, and the number of
    rows it links to.
    """
    for batch in _rebatch_by_tile(slice_batches(batches, "text", 4 * 1024 * 1024)):
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        labels = nodes.copy()
        n_links = np.zeros(len(batch), np.int64)
        for start, end in pairwise(_group_bounds(batch, _TILE)):
            tile = batch[start:end]
            left, right = map(
                np.concatenate, zip(*_iter_candidate_pairs(settings, tile))
            )
            linked = (
                exact_jaccard_similarities(
                    tile["text"], settings.shingle_words, left, right
                )
                >= settings.threshold
            )
            left, right = left[linked], right[linked]
            np.add.at(n_links, start + left, copies[start + right])
            np.add.at(n_links, start + right, copies[start + left])
            _propagate_min_labels(labels[start:end], left, right)
        yield nodes[n_links > 0], labels[n_links > 0], n_links[n_links > 0]


def _propagate_min_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Set each label, in place, to the minimum label in its connected component."""
    while (differs := labels[left] != labels[right]).any():
        np.minimum.at(labels, left[differs], labels[right[differs]])
        np.minimum.at(labels, right[differs], labels[left[differs]])
