"""Tests that source mixing meets its targets using entropy-balanced sampling rates."""

import math
from collections import Counter, defaultdict

import pytest

from holdfast.llm.mixing import mix, mix_report
from holdfast.llm.recipe import assign_source_weights
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"

# The sources contain 30,000, 6,000, 1,500, 300 and 600 words, with 10 to 50 words per document.
DOC_COUNTS_BY_SOURCE = {
    "big": 1_000,
    "middle": 200,
    None: 50,
    "tiny": 10,
    "unwanted": 20,
}
ROWS = [
    (10_000 * source_index + n, generate_text(n, 10 + 10 * (n % 5)), source)
    for source_index, (source, n_documents) in enumerate(DOC_COUNTS_BY_SOURCE.items())
    for n in range(n_documents)
]
WEIGHT_ROWS = [
    ("big", 3.0),
    ("middle", 1.0),
    ("middle", 1.0),
    (None, 0.75),
    ("tiny", 2.0),
    ("absent", 9.0),
]


@pytest.fixture(scope="module")
def report(spark):
    by_source = defaultdict(list)
    for row in mix_report(
        table(spark, ROWS, DOCUMENT_SCHEMA), table(spark, WEIGHT_ROWS, WEIGHTS_SCHEMA)
    ).collect():
        by_source[row.source].append(row)
    return by_source


def test_redistributes_shortfall_from_exhausted_sources(report):
    # The null source only reaches its cap after the shortfall from "tiny" is redistributed.
    targets = {"big": 19_800, "middle": 13_200, None: 4_500, "tiny": 900, "unwanted": 0}
    assert {source: rows[0].target for source, rows in report.items()} == pytest.approx(
        targets
    )
    assert {source: rows[0].source_size for source, rows in report.items()} == {
        s: 30 * n for s, n in DOC_COUNTS_BY_SOURCE.items()
    }


def test_sampling_rates_are_exponential_in_size_and_meet_targets(report):
    for source in ("big", "middle"):
        rows = report[source]
        tilt = next(math.log(row.rate) / row.size for row in rows if row.size == 10)
        assert [row.rate for row in rows] == pytest.approx(
            [min(math.exp(tilt * row.size), 3) for row in rows]
        )
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-4
        )


def test_copy_counts_match_rates_and_meet_targets_within_half_a_document(report):
    for rows in report.values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        assert all(row.taken == row.copies * row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 25
    for size in (10, 50):
        size_group = [row for row in report["big"] if row.size == size]
        assert sum(row.copies for row in size_group) / len(size_group) == pytest.approx(
            size_group[0].rate, abs=0.1
        )


def test_short_documents_offset_rounding_error_of_long_document(spark):
    # Each source has one 3,000-word document, plus another 3,000 words in documents of 10 to 50 words.
    sizes = [3_000, *[10 + 10 * (n % 5) for n in range(100)]]
    targets = {"a": 4_000, "b": 4_400, "c": 5_000, None: 7_000, "e": 7_600, "f": 8_000}
    rows = [
        (n, generate_text((source, n), size), source)
        for source in targets
        for n, size in enumerate(sizes)
    ]
    weights = table(
        spark,
        [(source, float(target)) for source, target in targets.items()],
        WEIGHTS_SCHEMA,
    )
    sampled_words = Counter()
    for row in mix_report(table(spark, rows, DOCUMENT_SCHEMA), weights).collect():
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate)
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.005)


def test_mix_matches_report_regardless_of_row_order_and_partitioning(spark, report):
    documents = corpora.with_clashing_columns(
        table(spark, ROWS[::-1], DOCUMENT_SCHEMA, n_parts=7)
    )
    mixed = corpora.without_clashing_columns(
        mix(documents, table(spark, WEIGHT_ROWS, WEIGHTS_SCHEMA))
    )
    copies = {row.doc_id: row.copies for rows in report.values() for row in rows}
    assert Counter(mixed) == +Counter({row: copies[row[0]] for row in ROWS})


def test_handles_edge_case_rows_with_auto_broadcast_disabled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(*row, None) for row in corpora.edge_case_documents()] + [
        (1, "a\u00a0b\x0bc", None),
        (2, None, "silent"),
    ]
    weights = table(
        spark,
        [(None, 1.0), ("silent", 5.0), ("silent", None), (None, math.nan)],
        WEIGHTS_SCHEMA,
    )
    sizes = [0, 0, 0, 45_000, 8, 60, 60, 40, 40, 40, 50, 50, 0, 2, 0]
    actual = mix_report(table(spark, rows, DOCUMENT_SCHEMA), weights).select(
        "doc_id", "size", "taken", "copies"
    )
    assert_same_rows(
        actual, [(row[0], size, size, 1) for row, size in zip(rows, sizes, strict=True)]
    )


def test_empty_input_returns_no_rows(spark):
    documents = table(spark, [], DOCUMENT_SCHEMA)
    assert mix_report(documents, assign_source_weights(documents)).count() == 0


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "\uff5e", "🙂", None]
    weights = assign_source_weights(
        table(spark, [(1, "", source) for source in sources[::-1] * 2], DOCUMENT_SCHEMA)
    )
    assert_same_rows(weights, zip(sources, [5.0, 2.0, 1.0, 5.0, 2.0]))
