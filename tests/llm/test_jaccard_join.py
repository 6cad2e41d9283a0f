"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import jaccard_join
from holdfast.llm.components import connected_components
from holdfast.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from holdfast.llm.runtime import Workspace
from holdfast.llm.shingles import exact_jaccard_similarities, minhash_signatures
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, table, words


def shingle_set(text: str | None, size: int = 5) -> set:
    tokens = (text or "").lower().encode().split()
    return {tuple(tokens[n : n + size]) for n in range(max(len(tokens) - size, 0) + 1)}


def jaccard_similarity(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_clusters(
    rows: list[tuple], threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    shingles = [shingle_set(text, shingle_size) for _, text in rows]
    neighbors = defaultdict(set)
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if jaccard_similarity(shingles[a], shingles[b]) >= threshold:
            neighbors[a].add(b)
            neighbors[b].add(a)
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    representatives = [
        min(members, key=lambda n: (rows[n][0] is None, rows[n][0] or 0, n))
        for members in clusters
    ]
    return [
        (
            row[0],
            rows[representatives[n]][0],
            len(neighbors[n]),
            representatives[n] == n,
        )
        for n, row in enumerate(rows)
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    rng = random.Random(3)
    base = words("base", 150)
    chain_words = words("drift", 400)
    texts = []
    for n in range(60):
        variant = list(base)
        for _ in range(rng.randint(0, 4)):
            variant[rng.randrange(len(base))] = f"edit{n}"
        texts.append(" ".join(variant))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(n, 3 + 2 * n)}"
        for n in range(30)
    ]
    # Boundary cases: a Jaccard similarity of 8/10 is exactly at the threshold, and 8/11 is below it.
    texts += [
        generate_text("edge", 12),
        generate_text("edge", 14),
        generate_text("below", 12),
        generate_text("below", 15),
    ]
    texts += ["two words", "TWO\n words ", "two", " ".join(base).upper()]
    rng.shuffle(texts)
    return list(enumerate(texts)) + corpora.edge_case_documents()


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(block_texts=7),
        JoinSettings(0.6, 3, block_shingles=2_000),
    ],
)
def test_clusters_and_edge_counts_match_brute_force(spark, configure, settings):
    if settings.block_texts == 7:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = make_near_duplicate_corpus()
    expected = brute_force_clusters(rows, settings.threshold, settings.shingle_words)
    assert_same_rows(cluster_near_duplicates(table(spark, rows), settings), expected)


def test_counts_edges_in_large_clique_without_enumerating_pairs(spark, monkeypatch):
    row_counts, by_tile = [], jaccard_join._by_tile
    monkeypatch.setattr(
        jaccard_join,
        "_by_tile",
        lambda df: row_counts.append(df.count()) or by_tile(df),
    )
    template = generate_text("template", 100)
    rows = [(n, f"{template} serial{n}") for n in range(20_000)] + [
        (20_000, f"{template} {generate_text('outsider', 20)}")
    ]
    clusters = cluster_near_duplicates(table(spark, rows))
    assert_same_rows(
        clusters.groupBy("class_id", "n_links").count(), [(0, 20_000, 20_001)]
    )
    assert row_counts[0] < 48 * len(rows) and row_counts[1] < 2 * len(rows)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [*corpora.edge_case_documents(), (1, generate_text("shared id", 41))]
    deduplicated = drop_near_duplicates(
        corpora.with_clashing_columns(table(spark, rows))
    )
    expected = [
        row
        for row, assignment in zip(rows, brute_force_clusters(rows))
        if assignment[-1]
    ]
    assert_same_rows(corpora.without_clashing_columns(deduplicated), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0


def test_minhash_match_rate_estimates_jaccard_similarity():
    texts = [generate_text(n // 2, 84 + 20 * (n % 2)) for n in range(2_000)]
    signatures, _ = minhash_signatures(pa.array(texts), 5, 192)
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(192 * 0.8, rel=0.005)
    assert matches.var() == pytest.approx(192 * 0.8 * 0.2, rel=0.15)


def test_exact_similarities_span_multiple_bitsets():
    texts = [generate_text("long", n) for n in (5_000, 4_100, 3)] + [None, "a " * 50]
    left, right = np.triu_indices(len(texts), 1)
    expected = [
        jaccard_similarity(shingle_set(texts[a]), shingle_set(texts[b]))
        for a, b in zip(left, right)
    ]
    assert (
        exact_jaccard_similarities(pa.array(texts), 5, left, right).tolist() == expected
    )


def test_min_matches_is_lowest_count_where_posterior_meets_tolerance():
    settings = JoinSettings(tolerance=1e-3)
    grid = np.linspace(0, 1, 200_001)
    for n_compared, min_matches in settings.min_matches.items():
        densities = [
            grid**matches * (1 - grid) ** (n_compared - matches)
            for matches in (min_matches - 1, min_matches)
        ]
        posterior_below_min, posterior_at_min = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert posterior_below_min < settings.tolerance <= posterior_at_min


def test_prunes_dissimilar_candidates_before_exact_verification():
    settings = JoinSettings()
    signatures, _ = minhash_signatures(
        pa.array([generate_text("same start", n) for n in (100, 105, 300)]),
        5,
        settings.n_hashes,
    )
    tile = dict.fromkeys(
        ("band", "bucket", "low_block", "high_block", "block"), [0, 0, 0]
    )
    batch = pa.record_batch(
        {
            **tile,
            "clique": [1, 2, 3],
            "signature": [row.tobytes() for row in signatures],
        }
    )
    assert [
        list(zip(*chunk))
        for chunk in jaccard_join._iter_candidate_pairs(settings, batch)
    ] == [[(0, 1)]]


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(5).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(999, leaf) for leaf in range(100, 200)],
        (500, 500),
    ]
    with Workspace(spark, "test") as workspace:
        roots = connected_components(
            table(spark, edges, "node long, other long"), workspace
        )
        assert_same_rows(
            roots,
            [(n, 0) for n in range(1, 60)]
            + [(n, 100) for n in [*range(101, 200), 999]],
        )
