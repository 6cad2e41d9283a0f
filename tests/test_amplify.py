"""Tests that amplification creates numbered replicas differing from the source rows only by bounded noise."""

from __future__ import annotations

import numpy as np
import pytest

from holdfast.operators.amplify import amplify
from tests.comparing import assert_same_rows
from tests.rows import collect_column, collect_by_key, table


@pytest.fixture
def source(spark):
    rows = [("A", 1, 10, 50.0, "500.5"), ("B", 0, None, -20.0, " ")]
    return table(
        spark,
        rows,
        "customer_id string, flag int, tenure bigint, charges double, total string",
    )


@pytest.mark.parametrize("factor", [2, 100, 101, 250])
def test_generates_each_replica_id_exactly_once(source, factor):
    expected = [
        f"{base_id}-r{replica}" for base_id in "AB" for replica in range(factor)
    ]
    assert sorted(collect_column(amplify(source, factor), "customer_id")) == sorted(
        expected
    )


@pytest.mark.parametrize("factor", [1, 0, -3])
def test_factor_of_one_or_less_is_noop(source, factor):
    assert amplify(source, factor) is source


def test_per_row_multiplier_scales_only_numeric_columns(source):
    replicas = collect_by_key(amplify(source, 20), "customer_id")
    for replica in range(20):
        row_a = replicas[f"A-r{replica}"]
        row_b = replicas[f"B-r{replica}"]
        assert (row_a.tenure, row_a.charges, row_a.total) == (
            10 * row_a.flag,
            50 * row_a.flag,
            "500.5",
        )
        assert (row_b.flag, row_b.tenure, row_b.total) == (0, None, " ")
        assert row_b.charges / -20 != pytest.approx(row_a.flag, abs=1e-12)


def test_multipliers_are_uniform_within_two_percent(source):
    multipliers = np.sort(
        collect_column(amplify(source.filter("flag = 1"), 5_000), "flag")
    )
    assert multipliers[0] >= 0.98 and multipliers[-1] < 1.02
    assert np.abs(multipliers - np.linspace(0.98, 1.02, 5_000)).max() < 0.04 * 0.03


def test_replicas_depend_on_seed_but_not_on_partitioning(source):
    assert_same_rows(
        amplify(source.repartition(7), 30), amplify(source.coalesce(1), 30)
    )
    assert set(collect_column(amplify(source, 30, seed=1), "charges")).isdisjoint(
        collect_column(amplify(source, 30), "charges")
    )


def test_excluded_columns_keep_their_values_and_type(source):
    replicas_df = amplify(source, 5, exclude=["flag"])
    assert dict(replicas_df.dtypes)["flag"] == "int"
    assert set(collect_column(replicas_df, "flag")) == {0, 1}


def test_id_column_is_optional(source):
    no_id_df = source.drop("customer_id")
    replicas_df = amplify(no_id_df, 4)
    assert (replicas_df.columns, replicas_df.count()) == (no_id_df.columns, 8)
