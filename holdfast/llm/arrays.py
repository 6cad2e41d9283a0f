"""Vectorized helpers for text batches, which tasks process as one flat array with offsets."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio. It is odd and has well-distributed bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total weight, excluding each slice's last item, is within ``limit``."""
    batch_ids = lengths_to_offsets(weights)[:-1] // limit
    batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*batch_starts, len(batch_ids)]))


def slices_by_size(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Split texts with ``slices_by_weight``, using their byte lengths as weights."""
    return slices_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets. Inverse of ``to_flat_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the zero-padded 8-byte window at each offset, including ``len(data)``, as a little-endian uint64."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function whose high output bits depend on every input bit."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


@cache
def _build_case_folding_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    code_points[0xD800:0xE000] = SPACE
    characters = pa.array([decode(code_points)])
    normalised = pc.utf8_lower(
        pc.replace_substring_regex(characters, r"[^\pL\pM\pN]", " ")
    )
    return np.frombuffer(normalised[0].as_py().encode("utf-32-le"), np.uint32)


def fold(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Normalise case, punctuation and whitespace, and return the concatenated code points and their offsets.

    Each text is reduced to its case-folded NFKC runs of letters, marks and digits, each followed by one space.
    """
    texts = [
        unicodedata.normalize("NFKC", (text or "").casefold()) + " " for text in texts
    ]
    code_points = _build_case_folding_table().take(
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    )
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    lengths = np.add.reduceat(
        keep_mask,
        lengths_to_offsets([len(text) for text in texts])[:-1],
        dtype=np.int64,
    )
    return code_points[keep_mask], lengths_to_offsets(lengths)


def decode(code_points: np.ndarray) -> str:
    """Convert an array of code points to a string."""
    return code_points.tobytes().decode("utf-32-le")
