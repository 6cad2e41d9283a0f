"""Tests for token counts and token files against full-text encoding with the `tokenizers` library."""

import json
import os
import random
import struct
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql.functions import col, md5, repeat, spark_partition_id
from tokenizers import Tokenizer

from holdfast.llm.token_counts import count_tokens
from holdfast.llm.token_files import read_token_files, with_checksums, write_token_files
from holdfast.llm.tokenizing import Encoder
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, table

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000.,!?'<|>1Σİé\u0301\u0327漢🙂\0",
    *[
        "  ",
        "'s",
        "'ll",
        "the",
        "The",
        "ing",
        "2024",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]


@cache
def definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(definition(name))


@cache
def forgetful_encoder(name: str) -> Encoder:
    return Encoder(definition(name), memory_bytes=4_000)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder = forgetful_encoder(name)
    expected = [reference_token_ids(name, text) for text in texts]
    assert encoder.by_words
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert encoder.count(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(definition(BYTE_BPE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config))
    text = "one,\ntwo. three"
    assert not encoder.by_words
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == encoder.tokenizer.encode(text).ids
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_chunked_counts_match_full_text_and_overlap_grows_as_needed(spark, name):
    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=10 * n))) for n in range(150)
    ]
    rows += [(200, generate_text(1, 30) + "x" * 2_000 + generate_text(2, 3_000))]
    rows += [(201, "1234567 " * 300), (202, "a" + " " * 3_000 + "b")]
    counts = count_tokens(
        table(spark, rows), name, chunk_bytes=101, overlap_bytes=90
    ).collect()
    expected = [
        (doc_id, len(text.encode()), len(reference_token_ids(name, text)))
        for doc_id, text in rows
    ]
    assert_same_rows([row[:3] for row in counts], expected)
    overlaps = {row.doc_id: row.overlap_bytes for row in counts}
    assert (overlaps[1], overlaps[201], overlaps[200]) == (0, 90, 90 * 8 * 8)


def test_count_tokens_handles_edge_case_rows_and_empty_input(spark):
    rows = corpora.edge_case_documents()
    counts = count_tokens(
        corpora.with_clashing_columns(table(spark, rows)), BYTE_BPE
    ).drop("overlap_bytes")
    assert_same_rows(
        counts,
        [
            (n, len((text or "").encode()), len(reference_token_ids(BYTE_BPE, text)))
            for n, text in rows
        ],
    )
    assert count_tokens(table(spark, []), BYTE_BPE).count() == 0


def test_token_files_round_trip_as_contiguous_stream_ordered_by_doc_id(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (n * 37 % 100, generate_text(n, n)) for n in range(100)
    ] + corpora.edge_case_documents()
    write_token_files(
        corpora.with_clashing_columns(table(spark, rows)),
        str(tmp_path),
        WORD_BPE,
        end_id=2,
    )
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 3

    tokens = read_token_files(spark, str(tmp_path))
    stream = sorted(tokens.collect(), key=lambda row: row.start)
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stream],
        [(n, reference_token_ids(WORD_BPE, t) + [2]) for n, t in rows],
    )
    assert [row.start for row in stream] == [
        0,
        *accumulate(len(row.ids) for row in stream[:-1]),
    ]
    assert [row.doc_id for row in stream] == [None] * 4 + sorted(
        n for n, _ in rows if n is not None
    )
    checksums = [
        (*row[:3], zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids)))
        for row in stream
    ]
    assert_same_rows(with_checksums(tokens), checksums)


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, tmp_path, configure
):
    text = repeat(md5(col("id").cast("string")), 3).alias("text")
    documents = spark.range(0, 12_000, 2, numPartitions=1).select(
        col("id").alias("doc_id"), text
    )
    configure("spark.sql.adaptive.enabled", False)
    write_token_files(
        documents, str(tmp_path), WORD_BPE, end_id=2, stripe_bytes=64 * 1024
    )
    (file,) = tmp_path.glob("tokens/*.orc")
    assert orc.ORCFile(file).nstripes > 2

    def count_scanned_rows(doc_id: int) -> int:
        filtered = read_token_files(spark, str(tmp_path)).filter(
            col("doc_id") == doc_id
        )
        filtered.collect()
        scan = filtered._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # Odd-numbered IDs fall within the row groups' min/max ranges, so only the Bloom filters can rule them out.
    assert (count_scanned_rows(5_000), count_scanned_rows(5_001)) == (1_000, 0)
    configure("spark.sql.files.maxPartitionBytes", file.stat().st_size // 3)
    assert (
        read_token_files(spark, str(tmp_path))
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_empty_input_produces_empty_token_stream(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), WORD_BPE, end_id=2)
    assert with_checksums(read_token_files(spark, str(tmp_path))).count() == 0
