"""Tests for benchmark contamination detection against a reference edit-distance implementation."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.arrays import decode, fold
from holdfast.llm.decontamination import (
    ItemMatcher,
    contamination_report,
    decontaminate,
)
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, table

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [(n, generate_text(f"item {n}", 20 + 15 * n)) for n in range(4)]


def min_edit_distance(pattern: str, text: str) -> int:
    indices = np.arange(len(pattern) + 1)
    pattern_chars = np.array(list(pattern))
    column, min_distance = indices, len(pattern)
    for char in text:
        costs = np.append(
            0, np.minimum(column[1:] + 1, column[:-1] + (pattern_chars != char))
        )
        column = np.minimum.accumulate(costs - indices) + indices
        min_distance = min(min_distance, int(column[-1]))
    return min_distance


def expected_leaks(items: list[tuple], text: str, error_rate: float) -> list[tuple]:
    distances = [
        (min_edit_distance(pattern, text), item_id, len(pattern))
        for item_id, pattern in items
    ]
    return sorted(
        (edits, item_id)
        for edits, item_id, length in distances
        if edits <= int(length * error_rate)
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("abâ", min_size=1, max_size=14), min_size=1, max_size=3),
    st.lists(st.text("abâ", max_size=30), min_size=1, max_size=4),
    st.sampled_from([0.0, 0.1, 0.25, 0.5]),
)
def test_short_patterns_match_reference_edit_distance(patterns, texts, error_rate):
    items = list(enumerate(patterns))
    actual = ItemMatcher(items, error_rate, 1).find(texts)
    assert [sorted(leaks) for leaks in actual] == [
        expected_leaks(items, text, error_rate) for text in texts
    ]


@pytest.mark.parametrize("error_rate", [0.01, 0.1, 0.2])
def test_long_items_match_only_within_max_edit_distance(error_rate):
    rng = random.Random(1)
    items = [(item_id, text.replace(" ", "")) for item_id, text in BENCHMARK_ITEMS]
    texts = []
    for n in range(40):
        chars = list(items[n % len(items)][1])
        for _ in range(int(len(chars) * error_rate) + rng.randint(-1, 3)):
            position = rng.randrange(len(chars))
            chars[position : position + 1] = rng.choice(
                [[], ["q"], ["q", chars[position]]]
            )
        texts.append(
            "q" * rng.choice([0, 30]) + "".join(chars) + "q" * rng.choice([0, 30])
        )
    expected = [expected_leaks(items, text, error_rate) for text in texts]
    assert 0 < sum(map(bool, expected)) < len(texts)
    assert [
        sorted(leaks) for leaks in ItemMatcher(items, error_rate, 1).find(texts)
    ] == expected


def test_fold_normalizes_case_punctuation_and_whitespace():
    code_points, offsets = fold(
        ["  Große,\n\tＳＴＲＡＳＳＥ!! ", None, "?!", "Cafe\u0301 42"]
    )
    assert decode(code_points) == "grosse strasse café 42 "
    assert offsets.tolist() == [0, 15, 15, 15, 23]


@pytest.mark.parametrize("block_chars", [1_000_000, 700])
def test_report_is_independent_of_block_size(spark, block_chars):
    short_item = BENCHMARK_ITEMS[0][1]
    long_item = BENCHMARK_ITEMS[3][1]
    midpoint = len(long_item) // 2
    contaminated = [
        (
            1,
            f"{generate_text(1, 30)} {short_item.upper().replace(' ', '!! ')} {generate_text(2, 30)}",
        ),
        (2, f"{short_item[:40]}qq{short_item[40:]}\n{long_item}"),
        (None, f"{generate_text(3, 60_000)} {long_item}"),
    ]
    clean = [
        (4, long_item[:midpoint]),
        (5, long_item[midpoint:]),
        (6, "yes"),
        *corpora.edge_case_documents(),
    ]
    benchmark = table(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[0],
            (7, None),
            (8, ""),
            (9, "Yes"),
            (None, generate_text("unnamed", 9)),
        ],
        BENCHMARK_SCHEMA,
    )
    documents = corpora.with_clashing_columns(table(spark, contaminated + clean))

    report = contamination_report(documents, benchmark, block_chars=block_chars)
    expected_matches = [(1, True, 1, 0, 0), (2, True, 2, 3, 0), (None, True, 1, 3, 0)]
    assert_same_rows(
        report,
        expected_matches + [(doc_id, False, 0, None, None) for doc_id, _ in clean],
    )
    decontaminated = decontaminate(documents, benchmark, block_chars=block_chars)
    assert_same_rows(corpora.without_clashing_columns(decontaminated), clean)


def test_handles_empty_documents_or_benchmark(spark):
    documents = table(spark, [(1, BENCHMARK_ITEMS[0][1])])
    benchmark = table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    assert contamination_report(table(spark, []), benchmark).count() == 0
    assert_same_rows(
        decontaminate(documents, table(spark, [], BENCHMARK_SCHEMA)), documents
    )


def test_report_runs_matcher_once_without_shuffle(spark):
    plan = corpora.executed_plan(
        contamination_report(
            table(spark, [(1, "a")]), table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        )
    )
    assert plan.count("find_items(") == 1 and "Exchange" not in plan
