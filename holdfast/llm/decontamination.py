"""Finding benchmark items in documents, even if they were edited on the way.

An item that occurs with at most k edits leaves at least one of any k + 1 pieces intact. Each task therefore looks for
exact pieces with an Aho-Corasick automaton, and measures the edit distance around the hits with Myers's bit-parallel
algorithm (1999). Chance hits are weeded out by the same argument one level up (Navarro and Baeza-Yates, 1999): if the
pieces are grouped into sections, some section of n pieces has fewer than n edits. Sections fit in a machine word, so
all hits are tried at once. No occurrence within the budget is missed, and nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, get, length, size, sort_array

from holdfast.llm.arrays import (
    decode,
    fold,
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
)
from holdfast.llm.documents import doc_id, pack_rows, unpack_rows
from holdfast.llm.runtime import make_text_udf
from holdfast.sources.scratch import materialize

ERROR_RATE = 0.1
MIN_ITEM_CHARS = 20
BLOCK_CHARS = 4_000_000

Item = tuple[int | None, str]

_MATCHES_SCHEMA = "array<struct<edits: int, item_id: bigint>>"
_WORD_BITS = 64
_PIECES_PER_SECTION = 4
_HIT_BATCH_SIZE = 32_768


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return doc_id, contaminated, n_items, closest_item and its edits for each row; see ``with_benchmark_matches``."""
    matches = col("leaks")
    best_match = get("leaks", 0)
    return with_benchmark_matches(
        documents.select(doc_id(), "text"), benchmark, **options
    ).select(
        "row.doc_id",
        (size(matches) > 0).alias("contaminated"),
        size(matches).alias("n_items"),
        best_match["item_id"].alias("closest_item"),
        best_match["edits"].alias("edits"),
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item; see ``with_leaks``."""
    return unpack_rows(
        with_benchmark_matches(documents, benchmark, **options).filter(
            size("leaks") == 0
        )
    )


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_ITEM_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each document as a ``row`` struct with ``leaks``, a sorted array of (edits, item_id) per matching item.

    Documents and ``benchmark`` items (item_id, text) are compared after normalising case, punctuation and whitespace.
    An item matches if its Levenshtein distance to some substring of the document is at most ``error_rate`` times the
    item's length. Null items are skipped, as are those shorter than ``min_chars``, which would match by chance.
    Duplicate items count once. Null or empty documents have no matches, and long documents are searched in full. Rows
    are evaluated independently, regardless of their id and other columns. Empty input produces an empty result.

    Items are broadcast in blocks of about ``block_chars`` characters, and each block requires a pass over the corpus.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    df = pack_rows(documents, array().cast(_MATCHES_SCHEMA).alias("leaks"))
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_chars)):
        matches = _build_match_column(
            documents.sparkSession, items, error_rate, max(min_chars, 1)
        )
        df = (materialize(df) if block_idx else df).withColumn(
            "leaks", sort_array(concat("leaks", matches))
        )
    return df


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Item]]:
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    n_blocks = (
        1 + (items.agg(F.sum(length("text"))).collect()[0][0] or 0) // block_chars
    )
    block, n_chars = [], 0
    for item_id, text in items.repartition(n_blocks).toLocalIterator():
        if block and n_chars + len(text) > block_chars:
            yield block
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(text)
    if block:
        yield block


def _build_match_column(
    spark: SparkSession, items: list[Item], error_rate: float, min_chars: int
) -> Column:
    broadcast_items = spark.sparkContext.broadcast(items)

    def find_items(texts: pa.Array) -> list:
        return _get_matcher(broadcast_items, error_rate, min_chars).find(
            texts.to_pylist()
        )

    return make_text_udf(spark, find_items, _MATCHES_SCHEMA)("row.text")


@lru_cache(maxsize=1)
def _get_matcher(block: Broadcast, error_rate: float, min_chars: int) -> ItemMatcher:
    return ItemMatcher(block.value, error_rate, min_chars)


def myers_distances(match_masks: Iterable, all_ones, pattern_length) -> Iterator:
    """Yield, for each text position, the minimum edit distance between the pattern and a substring ending there.

    Each character's mask has a bit set for every pattern position it matches. Masks may be Python integers, for one
    pattern of any length, or arrays of machine words, to vectorize over many patterns and texts.
    """
    high_bit = all_ones ^ (all_ones >> 1)
    v_pos = all_ones
    v_neg = all_ones & 0
    distance = pattern_length
    for match_mask in match_masks:
        xv = match_mask | v_neg
        xh = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos, h_neg = v_neg | ~(xh | v_pos), v_pos & xh
        distance = distance + (h_pos & high_bit != 0) - (h_neg & high_bit != 0)
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = (h_neg | ~(xv | h_pos)) & all_ones
        v_neg = h_pos & xv
        yield distance


class ItemMatcher:
    """Approximate substring matcher that indexes the pieces and sections of a block of benchmark items."""

    def __init__(
        self, items: Sequence[Item], error_rate: float, min_chars: int
    ) -> None:
        code_points, offsets = fold(text for _, text in items)
        normalised = decode(code_points)
        patterns = [
            normalised[start:end].rstrip(" ") for start, end in pairwise(offsets)
        ]
        self._items = [
            (item_id, pattern, int(len(pattern) * error_rate))
            for (item_id, _), pattern in zip(items, patterns)
            if len(pattern) >= min_chars
        ]

        postings = defaultdict(list)
        sections = []
        masks = []
        for item_idx, (_, pattern, max_edits) in enumerate(self._items):
            piece_bounds = [
                len(pattern) * n // (max_edits + 1) for n in range(max_edits + 2)
            ]
            for first_piece in range(0, max_edits + 1, _PIECES_PER_SECTION):
                section_bounds = piece_bounds[
                    first_piece : first_piece + _PIECES_PER_SECTION + 1
                ]
                for start, end in pairwise(section_bounds):
                    postings[pattern[start:end]].append((len(sections), end - 1))
                # Truncation and character class collisions can only lower the distance, so no match is missed.
                section = pattern[section_bounds[0] : section_bounds[-1]][:_WORD_BITS]
                sections.append(
                    (item_idx, section_bounds[0], len(section), len(section_bounds) - 2)
                )
                masks_by_class = _build_match_masks(
                    [ord(character) % _WORD_BITS for character in section]
                )
                masks.append(
                    np.array([masks_by_class[n] for n in range(_WORD_BITS)], np.uint64)
                )

        self._sections = np.array(sections)
        self._masks = np.array(masks)
        self._uses = np.array(list(chain.from_iterable(postings.values())))
        self._first_use = lengths_to_offsets(
            [len(posting_list) for posting_list in postings.values()]
        )
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._pieces.add_word(piece, piece_id)
        self._pieces.make_automaton()

    def find(self, texts: Sequence[str | None]) -> list[list[tuple[int, int | None]]]:
        """Return the (edits, item_id) matches for each text."""
        matches = [[] for _ in texts]
        if not self._items:
            return matches
        code_points, offsets = fold(texts)
        normalised = decode(code_points)
        char_classes = (code_points % _WORD_BITS).astype(np.uint8)

        candidates = defaultdict(set)
        for hit_ends, sections, item_starts in self._hits(normalised):
            valid = self._section_holds(char_classes, sections, item_starts)
            rows = np.searchsorted(offsets, hit_ends[valid], side="right") - 1
            for row, item, start in zip(
                rows.tolist(),
                self._sections[sections[valid], 0],
                item_starts[valid].tolist(),
            ):
                candidates[row, item].add(start)

        for (row, item), starts in candidates.items():
            item_id, pattern, max_edits = self._items[item]
            masks, all_ones = _build_match_masks(pattern), (1 << len(pattern)) - 1
            windows = (
                normalised[max(low, offsets[row]) : min(high, offsets[row + 1] - 1)]
                for low, high in _merge_intervals(
                    (start - max_edits, start + len(pattern) + max_edits)
                    for start in sorted(starts)
                )
            )
            distances = (
                myers_distances(map(masks.__getitem__, text), all_ones, len(pattern))
                for text in windows
            )
            edits = min(chain.from_iterable(distances), default=len(pattern))
            if edits <= max_edits:
                matches[row].append((edits, item_id))
        return matches

    def _hits(
        self, normalised: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield exact piece matches in bounded batches of (end positions, section indices, implied item starts)."""
        hit_iter = chain.from_iterable(self._pieces.iter(normalised))
        while (
            hits := np.fromiter(islice(hit_iter, 2 * _HIT_BATCH_SIZE), np.int64)
        ).size:
            ends, piece_ids = hits.reshape(-1, 2).T
            n_postings = self._first_use[piece_ids + 1] - self._first_use[piece_ids]
            for batch in slices_by_weight(n_postings, _HIT_BATCH_SIZE):
                sections, piece_ends = self._uses[
                    concat_ranges(self._first_use[piece_ids[batch]], n_postings[batch])
                ].T
                hit_ends = np.repeat(ends[batch], n_postings[batch])
                yield hit_ends, sections, hit_ends - piece_ends

    def _section_holds(
        self, char_classes: np.ndarray, sections: np.ndarray, item_starts: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the hits whose enclosing section matches within its own edit limit."""
        _, section_starts, lengths, max_edits = self._sections[sections].T
        starts = item_starts + section_starts - max_edits
        all_ones = ~np.uint64(0) >> (_WORD_BITS - lengths).astype(np.uint64)
        steps = range((lengths + 2 * max_edits).max())
        masks = (
            self._masks[sections, char_classes.take(starts + step, mode="clip")]
            for step in steps
        )
        return (
            reduce(np.minimum, myers_distances(masks, all_ones, lengths)) <= max_edits
        )


def _build_match_masks(pattern: Iterable) -> dict:
    masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    return masks


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for low, high in intervals:
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged
