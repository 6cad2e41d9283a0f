"""Test profiles, chart data and association measures against NumPy, pandas and hand-computed results."""

from __future__ import annotations

import math
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from holdfast.operators import association, distributions, profiling
from holdfast.operators.replicas import deduplicate_subscribers, with_base_id
from holdfast.operators.survival import retention_curves
from holdfast.queries.profiles import approx_distinct_profile, approx_quantile_summary
from holdfast.schemas import NUMERIC_COLUMNS
from holdfast.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.rows import INF, NAN, collect_column, collect_by_key, table

TABLE_FIXTURES = ["supplied_tables", "odd_tables", "empty_tables"]


def _numbers(spark, values):
    return table(
        spark, [(value, i % 2) for i, value in enumerate(values)], "x double, churn int"
    )


def _filter_valid_values(values) -> list:
    return [
        value
        for value in values
        if isinstance(value, str) or (value is not None and math.isfinite(value))
    ]


@pytest.fixture
def sample() -> list[float]:
    return np.random.default_rng(3).standard_t(2, 2_001).round(2).tolist()


def test_deduplicate_subscribers_keeps_first_row_in_sort_order(spark):
    records = [
        ("A-r2", 1.0, "a"),
        ("A-r10", NAN, "b"),
        ("A-r10", 9.0, "c"),
        (None, 2.0, "d"),
        (None, None, "e"),
    ]
    df = table(spark, records, "customer_id string, x double, note string")
    for n_partitions in (1, 4, 17):
        deduplicated_df = deduplicate_subscribers(df.repartition(n_partitions))
        assert_same_rows(
            deduplicated_df, [("A", "A-r10", 9.0, "c"), (None, None, None, "e")]
        )
    assert_same_rows(deduplicate_subscribers(deduplicated_df), deduplicated_df)


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_approximate_quartiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = str(request.getfixturevalue(tables))
    summary = collect_by_key(approx_quantile_summary(spark, data_dir), "column_name")
    silver_df = read_table(spark, data_dir, "silver_subscribers")
    assert set(summary) == set(NUMERIC_COLUMNS)
    for name, row in summary.items():
        values = sorted(
            _filter_valid_values(collect_column(silver_df.select(name), name))
        )
        n = len(values)
        assert (row.n_values, row.min_value, row.max_value) == (
            n,
            min(values, default=None),
            max(values, default=None),
        )
        for quartile, probability in profiling.QUARTILES.items():
            candidates = values[
                math.floor((probability - 0.002) * n)
                - 1 : math.ceil((probability + 0.002) * n)
            ]
            assert row[quartile] in (candidates or [None])


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_distinct_estimates_are_exact_below_sketch_capacity(spark, request, tables):
    data_dir = str(request.getfixturevalue(tables))
    silver_df = with_base_id(read_table(spark, data_dir, "silver_subscribers"))
    values_by_column = {
        name: _filter_valid_values(collect_column(silver_df.select(name), name))
        for name in ("customer_id", "base_id", *NUMERIC_COLUMNS)
    }
    expected = [
        (name, len(values), len(set(values)))
        for name, values in values_by_column.items()
    ]
    assert_same_rows(approx_distinct_profile(spark, data_dir), expected)


def test_distinct_estimates_above_sketch_capacity_are_accurate_and_order_independent(
    spark,
):
    df = spark.range(600_000).select((col("id") % 400_000 / 7).alias("x"))
    estimate = profiling.approximate_cardinalities(df, ["x"]).first()
    assert estimate.approx_distinct == pytest.approx(400_000, rel=0.03)
    assert (
        profiling.approximate_cardinalities(df.repartition(3), ["x"]).first()
        == estimate
    )


def test_single_incompatible_value_widens_inferred_type(spark):
    records = [("1", "1", "1", " "), (" -2", str(2**63), "NaN", None)]
    df = table(spark, records, "a string, b string, c string, d string")
    types = {
        name: row.inferred_type
        for name, row in collect_by_key(
            profiling.inferred_types(df), "column_name"
        ).items()
    }
    assert types == {"a": "bigint", "b": "double", "c": "string", "d": "string"}


def test_exact_quantiles_match_numpy(spark, sample):
    probabilities = {"lowest": 0.0, "third": 1 / 3, "rare": 0.9993, "highest": 1.0}
    result = distributions.exact_quantiles(
        _numbers(spark, [*sample, None, NAN, INF]), ["x"], probabilities
    )
    assert_same_rows(
        result, [("x", len(sample), *np.quantile(sample, list(probabilities.values())))]
    )


def test_quantile_at_integer_rank_has_no_rounding_error(spark):
    df = _numbers(spark, [float(i) for i in range(91)])
    assert (
        distributions.exact_quantiles(df, ["x"], {"decile": 0.7}).first().decile == 63.0
    )


def test_histograms_match_numpy(spark):
    values = np.random.default_rng(4).exponential(size=1_000).tolist()
    counts, edges = np.histogram(values, 40)
    expected = zip(["x"] * 40, range(40), edges, edges[1:], counts)
    assert_same_rows(
        distributions.histograms(_numbers(spark, [*values, None, -INF]), ["x"]),
        expected,
    )

    densities_df = distributions.class_densities(
        _numbers(spark, values), ["x"]
    ).orderBy("churn", "bin_no")
    expected_densities = [
        np.histogram(values[churn::2], 30, density=True)[0] for churn in (0, 1)
    ]
    assert collect_column(densities_df, "density") == pytest.approx(
        np.concatenate(expected_densities)
    )


def test_histogram_of_constant_column_uses_unit_range(spark):
    bins_df = distributions.histograms(_numbers(spark, [3.0, 3.0]), ["x"], n_bins=2)
    assert_same_rows(bins_df, [("x", 0, 2.5, 3.0, 0), ("x", 1, 3.0, 3.5, 2)])


def test_box_plots_match_numpy(spark, sample):
    values = np.array(sample)
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    is_low = values < q1 - 1.5 * (q3 - q1)
    is_high = values > q3 + 1.5 * (q3 - q1)
    expected = (
        "x",
        len(sample),
        q1,
        median,
        q3,
        values[~is_low].min(),
        values[~is_high].max(),
        is_low.sum(),
        is_high.sum(),
    )
    assert_same_rows(
        distributions.box_plots(_numbers(spark, sample), ["x"]), [expected]
    )


def test_box_plot_whisker_is_clamped_to_quartile(spark):
    box_stats = distributions.box_plots(
        _numbers(spark, [0.0, 0.0, 0.0, 100.0]), ["x"]
    ).first()
    assert (box_stats.q3, box_stats.whisker_high, box_stats.n_high_outliers) == (
        25.0,
        25.0,
        1,
    )


def test_pearson_matches_pandas_on_pairwise_complete_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=300)
    pdf = pd.DataFrame(
        {"x": x, "near": 1e6 + x + rng.normal(size=300), "against": -x, "constant": 0.1}
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    matrix = association.pearson_correlations(
        spark.createDataFrame(pdf), list(pdf)
    ).collect()
    assert len(matrix) == 16
    for a, b, n_pairs, r in matrix:
        assert n_pairs == (pdf[a].notna() & pdf[b].notna()).sum()
        assert r == (
            None if "constant" in (a, b) else pytest.approx(pdf[a].corr(pdf[b]))
        )


def test_cramers_v_matches_reference_formula_on_sparse_tables(spark):
    rng = np.random.default_rng(6)
    categories = rng.integers(0, 60, 400)
    pdf = pd.DataFrame(
        {
            "many": categories,
            "few": categories // 20,
            "noise": rng.integers(0, 9, 400),
            "constant": 1,
        }
    )
    pdf = pdf.astype(str).mask(rng.random(pdf.shape) < 0.1, None)
    pairs = list(combinations(pdf, 2))

    def compute_expected(a: str, b: str) -> tuple:
        observed = pdf.groupby([a, b]).size().unstack(fill_value=0).to_numpy()
        phi_squared = (
            observed**2 / observed.sum(0) / observed.sum(1, keepdims=True)
        ).sum() - 1
        return (
            a,
            b,
            observed.sum(),
            math.sqrt(round(phi_squared, 14) / max(1, min(observed.shape) - 1)),
        )

    assert_same_rows(
        association.cramers_v(spark.createDataFrame(pdf), pairs),
        [compute_expected(*pair) for pair in pairs],
    )


def test_cramers_v_is_exact_at_zero_and_one(spark):
    records = [(a, b, a, None) for a, b in product("xyyzzzz", "pqq")]
    df = table(
        spark, records, "a string, independent string, same string, absent string"
    )
    result = association.cramers_v(df, [("a", other) for other in df.columns[1:]])
    assert {row.column_b: row.cramers_v for row in result.collect()} == {
        "independent": 0,
        "same": 1,
        "absent": None,
    }


def test_screening_keeps_strongest_of_redundant_features(spark):
    records = [
        (str(n % 2), str(n % 2 if n < 360 else 0), str(n // 2 % 2), n % 2)
        for n in range(400)
    ]
    df = table(spark, records, "strong string, echo string, noise string, churn int")
    result = association.screen_features(df, ["echo", "noise", "strong"]).drop(
        "v_churn"
    )
    assert_same_rows(
        result,
        [
            ("strong", None, "keep"),
            ("echo", "strong", "redundant"),
            ("noise", None, "weak"),
        ],
    )


def test_retention_curve_censors_retained_subscribers_at_their_tenure(spark):
    records = [
        (1.01, 1),
        (2.0, 0),
        (2.97, 1),
        (3.0, 0),
        (9.0, 1),
        (-4.0, 1),
        (NAN, 1),
        (5.0, None),
    ]
    curve_df = retention_curves(
        table(spark, records, "tenure double, churn int"), by=()
    )
    assert_same_rows(
        curve_df,
        [
            (1, 5, 1, 0.2, 0.8),
            (2, 4, 0, 0.0, 0.8),
            (3, 3, 1, 1 / 3, 1.6 / 3),
            (9, 1, 1, 1.0, 0.0),
        ],
    )
