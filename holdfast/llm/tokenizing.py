"""Task-local text encoding with a ``tokenizers`` vocabulary file.

Most words in a corpus repeat, and common tokenizers never merge across word boundaries. For those tokenizers, a worker
encodes each distinct word once and reuses the cached token ids. The result is identical to encoding the whole text.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from holdfast.llm.arrays import (
    from_flat_bytes,
    to_flat_bytes,
    is_whitespace,
    lengths_to_offsets,
    slices_by_size,
)

ENCODE_BYTES = 4 * 1024 * 1024
MEMORY_BYTES = 64 * 1024 * 1024

_LIBRARY_BYTES = 16 * 1024
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Tokenizer pipeline steps that process each side of a word boundary independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
_BYTE_MAPPERS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]
_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = np.array([chr(code) in _PUNCTUATION for code in range(256)])
_IS_ALPHANUMERIC = np.array([code < 128 and chr(code).isalnum() for code in range(256)])


class Vocabulary:
    """A ``tokenizer.json`` file, read on the driver and broadcast to the executors.

    A bare file name is resolved against the directory in the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
        self._definition = spark.sparkContext.broadcast(
            Path(base_dir, path).read_text(encoding="utf-8")
        )

    def encoder(self) -> Encoder:
        """Return the encoder for this vocabulary, cached per process."""
        return _get_encoder(self._definition.value)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


class Encoder:
    """Encode texts with ``tokenizers``, without added special tokens, truncation or padding. Nulls count as empty."""

    def __init__(self, definition: str, memory_bytes: int = MEMORY_BYTES) -> None:
        # Each Spark task has one core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.by_words = _supports_wordwise_encoding(json.loads(definition))
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._memory_bytes = memory_bytes
        self._known = pa.table(
            {
                "word": pa.array([], pa.large_binary()),
                "ids": pa.array([], _TOKEN_IDS_TYPE),
            }
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        ids, word_idx, text_offsets = self._words(texts)
        return np.diff(
            lengths_to_offsets(ids.value_lengths().to_numpy()[word_idx])[text_offsets]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        ids, word_idx, text_offsets = self._words(texts)
        ordered_ids = ids.take(word_idx)
        return (
            ordered_ids.values.to_numpy(),
            ordered_ids.offsets.to_numpy()[text_offsets],
        )

    def _words(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return the token ids per distinct word, each word's index into them, and each text's word offset."""
        data, offsets = to_flat_bytes(texts)
        is_word_start = (
            _word_starts(data) if self.by_words else np.zeros(len(data) + 1, bool)
        )
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start)
        words = from_flat_bytes(data, starts).dictionary_encode()

        dict_idx = pc.index_in(self._known["word"], value_set=words.dictionary)
        cache_hits = dict_idx.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(dict_idx.is_valid())
        cache_misses = np.delete(np.arange(len(words.dictionary)), cache_hits)
        ids = pa.concat_arrays(
            [*cached_ids.chunks, self._learn(words.dictionary.take(cache_misses))]
        )
        word_to_row = np.empty(len(ids), np.int32)
        word_to_row[np.concatenate((cache_hits, cache_misses))] = np.arange(len(ids))
        return (
            ids,
            word_to_row[words.indices.to_numpy()],
            np.searchsorted(starts, offsets),
        )

    def _learn(self, words: pa.Array) -> pa.ListArray:
        strings = words.cast(pa.large_string())
        id_chunks = []
        for batch_slice in slices_by_size(strings, _LIBRARY_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                strings[batch_slice].to_pylist(), add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        ids = pa.chunked_array(id_chunks, _TOKEN_IDS_TYPE).combine_chunks()

        cache = pa.concat_tables([self._known, pa.table({"word": words, "ids": ids})])
        while cache.nbytes > self._memory_bytes and len(cache):
            # Frequent words tend to be cached early, so evict the newer half.
            cache = cache.slice(0, len(cache) // 2)
        self._known = (
            cache.combine_chunks() if cache["word"].num_chunks > 256 else cache
        )
        return ids


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark positions where whitespace follows non-whitespace, or punctuation follows an ASCII letter or digit."""
    is_space = is_whitespace(data)
    # In UTF-8, every non-ASCII whitespace character starts with one of these lead bytes.
    may_be_space = is_space.copy()
    may_be_space[1:] |= data[:-1] == 0xC2
    may_be_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)

    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~may_be_space[:-1]
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    is_word_start[before_punctuation + 1] = _IS_ALPHANUMERIC[data[before_punctuation]]
    return is_word_start


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether splitting a text at ``_word_starts`` is known to preserve its token ids."""

    def get_steps(name: str, sequence_key: str) -> list[dict]:
        return (
            definition[name].get(sequence_key, [definition[name]])
            if definition.get(name)
            else []
        )

    def all_supported(steps: list[dict], supported: list[dict]) -> bool:
        return all(
            any(pattern.items() <= step.items() for pattern in supported)
            for step in steps
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    crosses_word_boundary = [
        token["lstrip"]
        or token["rstrip"]
        or any(c.isspace() or c in _PUNCTUATION for c in token["content"])
        for token in definition.get("added_tokens", [])
    ]
    return (
        bool(pre_tokenizers)
        and all_supported(pre_tokenizers[:1], _WORD_SPLITTERS)
        and all_supported(pre_tokenizers[1:], _BYTE_MAPPERS)
        and all_supported(get_steps("normalizer", "normalizers"), _WORDWISE_NORMALIZERS)
        and not any(crosses_word_boundary)
        and not definition["model"].get("dropout")
    )
