"""Task-local word shingling: MinHash signatures and exact pairwise Jaccard similarity.

Texts are lowercased and split into words on ASCII whitespace. A text with fewer words than the shingle size produces a
single shingle containing all its words, even if it has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.functions.draws import SEED
from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    from_flat_bytes,
    sliding_uint64,
    to_flat_bytes,
    is_whitespace,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_BITSET_CHUNK_BITS = 2_048
_PAIR_BATCH_SIZE = 4_096


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into words and return the concatenated word bytes, word offsets and word count per text."""
    data, offsets = to_flat_bytes(pc.utf8_lower(texts))
    is_space = is_whitespace(data)
    follows_boundary = np.append(True, is_space)
    follows_boundary[offsets] = True
    is_word_start = follows_boundary[:-1] & ~is_space
    n_words = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    return (
        data[~is_space],
        np.flatnonzero(np.append(is_word_start[~is_space], True)),
        n_words,
    )


def _shingle_starts(
    words: np.ndarray, n_words: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short texts and return the padded words, shingle start indices and shingle count per text."""
    padding = np.maximum(size - n_words, 0)
    if padding.any():
        words = np.insert(words, np.repeat(np.cumsum(n_words), padding), 0)
    n_shingles = n_words + padding - size + 1
    return (
        words,
        concat_ranges(lengths_to_offsets(n_words + padding)[:-1], n_shingles),
        n_shingles,
    )


def _word_hashes(word_bytes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    blocks = sliding_uint64(word_bytes)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    hashes = mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, n_extra_blocks)
    depths = 8 * concat_ranges(np.ones_like(long_idx), n_extra_blocks)
    extra_blocks = (
        blocks[starts[word_idx] + depths]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - depths, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        mix64(extra_blocks + depths.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes


def minhash_signatures(
    texts: pa.Array, size: int, n_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's MinHash signature (16 bits per hash) and its shingle count, including duplicates."""
    word_bytes, offsets, n_words = _words(texts)
    word_hashes, starts, n_shingles = _shingle_starts(
        _word_hashes(word_bytes, offsets), n_words, size
    )
    rolling_hashes = word_hashes[: len(word_hashes) - size + 1]
    for position in range(1, size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + word_hashes[position : position + len(rolling_hashes)]
        )
    # Multiplying by an odd number permutes the odd 32-bit integers.
    shingle_hashes = (mix64(rolling_hashes[starts]) >> np.uint64(32)).astype(
        np.uint32
    ) | 1
    multipliers = (
        mix64(np.arange(n_hashes, dtype=np.uint64) + SEED) >> np.uint64(32)
    ).astype(np.uint32) | 1
    text_starts = lengths_to_offsets(n_shingles)[:-1]
    min_hashes = np.stack(
        [np.minimum.reduceat(shingle_hashes * m, text_starts) for m in multipliers],
        axis=1,
    )
    return (min_hashes >> 1).astype(np.uint16), n_shingles


def exact_jaccard_similarities(
    texts: pa.Array, size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Jaccard similarity of each text pair's shingle sets, comparing words rather than hashes."""
    word_bytes, offsets, n_words = _words(texts)
    word_ids = (
        from_flat_bytes(word_bytes, offsets).dictionary_encode().indices.to_numpy() + 1
    )
    padded_ids, starts, n_shingles = _shingle_starts(word_ids, n_words, size)
    ngrams = np.ascontiguousarray(sliding_window_view(padded_ids, size)[starts])
    shingle_ids = (
        from_flat_bytes(ngrams, np.arange(len(starts) + 1) * ngrams[0].nbytes)
        .dictionary_encode()
        .indices
    )

    postings = np.sort(
        shingle_ids.to_numpy().astype(np.int64) << 32
        | np.repeat(np.arange(len(texts)), n_shingles)
    )
    postings = postings[np.diff(postings, prepend=-1) > 0]
    shingle_idx = postings >> 32
    text_idx = postings & (2**32 - 1)
    set_sizes = np.bincount(text_idx)

    # Represent each text as a bitset over the shingles that occur in more than one text.
    is_shared = np.bincount(shingle_idx) > 1
    text_idx = text_idx[is_shared[shingle_idx]]
    bits = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]
    n_common = np.zeros(len(left), np.int64)
    n_bits = int(is_shared.sum())
    for bit_start in range(0, n_bits, _BITSET_CHUNK_BITS):
        chunk = slice(
            *np.searchsorted(bits, [bit_start, bit_start + _BITSET_CHUNK_BITS])
        )
        membership = np.zeros(
            (len(texts), min(_BITSET_CHUNK_BITS, (n_bits - bit_start + 63) // 64 * 64)),
            bool,
        )
        membership[text_idx[chunk], bits[chunk] - bit_start] = True
        masks = np.packbits(membership, axis=1).view(np.uint64)
        for batch_start in range(0, len(left), _PAIR_BATCH_SIZE):
            pairs = slice(batch_start, batch_start + _PAIR_BATCH_SIZE)
            n_common[pairs] += np.bitwise_count(
                masks[left[pairs]] & masks[right[pairs]]
            ).sum(axis=1, dtype=np.int64)
    return n_common / (set_sizes[left] + set_sizes[right] - n_common)
