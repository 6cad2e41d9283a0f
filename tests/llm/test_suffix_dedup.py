"""Tests for repeated-passage detection against a brute-force sliding-window count."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.arrays import to_flat_bytes
from holdfast.llm.suffix_dedup import remove_repeated_passages, find_repeated_passages
from holdfast.llm.suffix_sorting import find_anchored_runs, multikey_quicksort
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, table


def brute_force_suffix_dedup(rows: list[tuple], window: int = 200) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[n : n + window] for text in texts for n in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for n in range(len(text) - window + 1):
            if counts[text[n : n + window]] > 1:
                duplicate_mask[n : n + window] = b"x" * window
        cleaned = b"".join(
            text[slice(*gap.span())] for gap in re.finditer(b"\0+", duplicate_mask)
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                cleaned,
            )
        )
    return results


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"aaaaaaa"])).map(b"".join),
        min_size=1,
    )
)
def test_multikey_quicksort_returns_ranks_and_common_prefix_lengths(strings):
    data, offsets = to_flat_bytes(pa.array(strings))
    actual = multikey_quicksort(data, offsets[:-1], np.diff(offsets))
    sorted_strings = sorted(strings)
    assert actual.rank.tolist() == [sorted_strings.index(string) for string in strings]
    assert actual.shared.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *sorted_strings], sorted_strings)
    ]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text("ab", min_size=12, max_size=60), min_size=1, max_size=5),
    st.integers(1, 12),
)
def test_runs_cover_each_window_once_with_consistent_anchors(texts, seed_length):
    data, offsets = to_flat_bytes(pa.array(texts))
    runs = find_anchored_runs(data, offsets, 12, seed_length)
    anchor_offsets = {}
    window_starts = []
    for start, anchor, end in zip(runs.start, runs.anchor, runs.end):
        for n in range(start, end - 11):
            assert (
                0
                <= anchor - n
                == anchor_offsets.setdefault(data[n : n + 12].tobytes(), anchor - n)
                <= 12 - seed_length
            )
            window_starts.append(n)
    assert window_starts == [
        n for start, end in zip(offsets, offsets[1:]) for n in range(start, end - 11)
    ]


@pytest.mark.parametrize("bucket_suffixes", [100_000, 150])
def test_repeated_passages_match_brute_force(spark, bucket_suffixes):
    passage = generate_text("passage", 70)
    digits = "".join(random.Random(1).choices("0123456789", k=600))
    texts = [
        f"{generate_text(n, n % 40)} {passage[n % 50 :]} {generate_text(-n, n % 30)}"
        for n in range(1, 150)
    ]
    texts += [
        f"<{digits[:200]}>",
        f"[{digits[:200]}]",
        f"<{digits[200:399]}>",
        f"[{digits[200:399]}]",
    ]
    texts += [
        digits[400:],
        digits[400:500],
        digits[500:],
        "=" * 201,
        "+" * 200,
        "x" + "ab" * 5_000 + "y",
    ]
    # The second occurrence spans the boundary between two fragments of a very long text.
    boundary_passage = generate_text("inner", 45)
    texts.append(
        f"{boundary_passage}|{generate_text('filler', 30_000)}".encode()[
            : 128 * 1024 - 90
        ].decode(errors="ignore")
        + boundary_passage
        + "."
    )
    rows = list(enumerate(texts)) + corpora.edge_case_documents()
    actual = find_repeated_passages(
        corpora.with_clashing_columns(table(spark, rows)),
        bucket_suffixes=bucket_suffixes,
    )
    assert_same_rows(actual, brute_force_suffix_dedup(rows))


@pytest.mark.parametrize(("alphabet", "window"), [("ab", 14), ("a\0é", 13)])
def test_finds_repeats_in_random_text_across_bucket_boundaries(spark, alphabet, window):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randint(0, 120)))) for n in range(40)
    ]
    expected = brute_force_suffix_dedup(rows, window)
    assert (
        0.1
        < sum(len(row[3]) for row in expected) / sum(row[1] for row in expected)
        < 0.9
    )
    assert_same_rows(
        find_repeated_passages(table(spark, rows), window, bucket_suffixes=40), expected
    )


def test_passage_removal_preserves_columns_and_returns_valid_utf8(spark):
    passage = generate_text("passage", 50)
    rows = [(1, f"one {passage}é"), (2, f"two, {passage}è"), (3, None), (None, "short")]
    cleaned = remove_repeated_passages(
        corpora.with_clashing_columns(table(spark, rows))
    )
    expected = [(1, "one\ufffd"), (2, "two,\ufffd"), (3, None), (None, "short")]
    assert_same_rows(corpora.without_clashing_columns(cleaned), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(table(spark, [])).count() == 0
