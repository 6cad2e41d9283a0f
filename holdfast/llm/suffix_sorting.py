"""Task-local routines for suffix array deduplication: suffix selection and bucket sorting."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import GOLDEN_RATIO_64, LOW_BYTE_MASKS, sliding_uint64, mix64

_POSITION_MASK = np.uint64(2**32 - 1)
_KEY_BYTES = 7


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``start`` and ``end`` are offsets into the flat byte buffer."""

    text: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray
    seed_hash: np.ndarray


class SortedStrings(NamedTuple):
    """Each string's sort ``rank`` (equal strings tie) and the longest common prefix (LCP) array, ``shared``."""

    rank: np.ndarray
    shared: np.ndarray

    def groups(self, length: int) -> np.ndarray:
        """Return a group id per rank. Two ranks share an id if and only if their first ``length`` bytes match."""
        return np.cumsum(self.shared < length)


def _widen_rolling_aggregate(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen a rolling aggregate from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:], width)
        width = width + step
    return values


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, seed: int
) -> AnchoredRuns:
    """Anchor each window at its minimizer: the leftmost substring of ``seed`` bytes with the lowest hash.

    Anchors depend only on window content, so equal windows have the same seed at the same offset.
    Every text must be at least ``window`` bytes long.
    """
    width = min(seed, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - width + 1] & LOW_BYTE_MASKS[width]
    )
    hashes = _widen_rolling_aggregate(
        hashes,
        width,
        seed,
        lambda left, right, n: left * (GOLDEN_RATIO_64 + np.uint64(2 * n)) + right,
    )
    packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _widen_rolling_aggregate(
        packed, 1, window - seed + 1, lambda left, right, _: np.minimum(left, right)
    )

    is_run_start = np.ones(len(minimizers) + 1, bool)
    is_run_start[1:-1] = minimizers[1:] != minimizers[:-1]
    is_run_start[offsets[:-1]] = is_run_start[offsets[1:] - window + 1] = True
    bounds = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    within_text = bounds[:-1] + window <= offsets[text_idx + 1]
    starts = bounds[:-1][within_text]
    anchors = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
    return AnchoredRuns(
        text_idx[within_text],
        starts,
        anchors,
        bounds[1:][within_text] + window - 1,
        hashes[anchors],
    )


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> SortedStrings:
    """Sort substrings of ``data`` (Bentley and Sedgewick, 1997), vectorised over all partitions at each level.

    Each partition is split three ways on the pivot's next seven bytes. Only the equal part advances to later bytes.
    """
    n, blocks = len(starts), sliding_uint64(data)

    def get_sort_keys(indices: np.ndarray, depths: np.ndarray) -> np.ndarray:
        # The last byte stores the key length, so a string sorts before the same string followed by zero bytes.
        n_bytes = np.minimum(lengths[indices] - depths, _KEY_BYTES)
        return (
            blocks[starts[indices] + depths] & LOW_BYTE_MASKS[n_bytes]
        ).byteswap() | n_bytes.astype(np.uint64)

    ranks = np.zeros(n, np.int64)
    split_depths = np.zeros(n, np.int64)
    pivots = np.zeros(n, np.uint64)
    indices = np.random.default_rng(0).permutation(n)
    part_ids, depths = np.zeros(n, np.int64), np.zeros(n, np.int64)
    keys = get_sort_keys(indices, depths)
    while indices.size:
        # A partition's id is its start position. The strings are shuffled, so the last write picks a random pivot.
        pivots[part_ids] = keys
        pivot = pivots[part_ids]
        less, equal = keys < pivot, keys == pivot
        n_less, n_equal = (
            np.bincount(part_ids[mask], minlength=n)[part_ids] for mask in (less, equal)
        )
        shifts = np.where(less, 0, np.where(equal, n_less, n_less + n_equal))
        part_ids += shifts
        split_depths[part_ids[shifts > 0]] = depths[shifts > 0]
        ranks[indices] = part_ids

        exhausted = equal & (keys & np.uint64(0xFF) < _KEY_BYTES)
        unsorted = np.flatnonzero(
            ~exhausted & (np.bincount(part_ids, minlength=n)[part_ids] > 1)
        )
        indices, part_ids, depths, keys, equal = (
            arr[unsorted] for arr in (indices, part_ids, depths, keys, equal)
        )
        depths += _KEY_BYTES * equal
        keys[equal] = get_sort_keys(indices[equal], depths[equal])

    order = np.argsort(ranks)
    lcp = lengths[order]
    splits = np.flatnonzero(np.diff(ranks[order])) + 1
    prev_idx, next_idx, depths = order[splits - 1], order[splits], split_depths[splits]
    key_diff = get_sort_keys(prev_idx, depths) ^ get_sort_keys(next_idx, depths)
    equal_bytes = 8 - np.searchsorted(LOW_BYTE_MASKS, key_diff)
    lcp[splits] = np.minimum(
        depths + equal_bytes, np.minimum(lengths[prev_idx], lengths[next_idx])
    )
    lcp[:1] = 0
    return SortedStrings(ranks, lcp)
