"""Test subscriber-level train/test splits and leakage detection."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from holdfast.operators import splits
from holdfast.plans.splitting import publish_split
from holdfast.queries.splits import subscriber_split
from holdfast.schemas import SILVER
from holdfast.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.rows import (
    collect_column,
    collect_by_key,
    make_synthetic_subscribers,
    silver_row,
    table,
)


@pytest.fixture
def rows(spark):
    return splits.labelled_rows(
        table(spark, make_synthetic_subscribers(2_000, n_replicas=3), SILVER)
    )


@pytest.mark.parametrize("tables", ["supplied_tables", "odd_tables", "empty_tables"])
def test_split_assigns_each_labelled_subscriber_once_and_holds_out_20_percent(
    spark, request, tables
):
    data_dir = str(request.getfixturevalue(tables))
    silver_rows = (
        read_table(spark, data_dir, "silver_subscribers")
        .select("customer_id", "churn")
        .collect()
    )
    row_counts = Counter(
        re.sub(r"-r[0-9]+\Z", "", customer_id)
        for customer_id, churn in silver_rows
        if customer_id is not None and churn in (0, 1)
    )
    assignments = collect_by_key(subscriber_split(spark, data_dir), "base_id")
    assert {base_id: row.n_rows for base_id, row in assignments.items()} == row_counts
    n_test = sum(row.side == "test" for row in assignments.values())
    assert abs(n_test - 0.2 * len(assignments)) <= 2 * math.sqrt(len(assignments))


def test_split_is_stable_when_input_is_repartitioned_or_grows(rows):
    def get_test_ids(df, **options) -> set[str]:
        return set(
            collect_column(
                splits.get_test_rows(splits.split_by_subscriber(df, **options)),
                "base_id",
            )
        )

    assert (
        get_test_ids(rows.repartition(17))
        == get_test_ids(rows)
        != get_test_ids(rows, seed=1)
    )
    assert get_test_ids(rows.filter("base_id < '1'")) == {
        base_id for base_id in get_test_ids(rows) if base_id < "1"
    }


def test_folds_are_grouped_by_subscriber_and_balanced(rows):
    folds_df = splits.assign_folds(
        splits.get_train_rows(splits.split_by_subscriber(rows)), 2
    )
    fold_sizes = Counter(
        row.fold
        for row in collect_by_key(
            folds_df.select("base_id", "fold").distinct(), "base_id"
        ).values()
    )
    assert set(fold_sizes) == {1, 2}
    assert fold_sizes[1] == pytest.approx(fold_sizes[2], rel=0.15)


def test_row_level_split_fails_leakage_check(rows):
    split_df = splits.split_by_row(rows)
    leaked_df = (
        splits.get_train_rows(split_df)
        .select("base_id")
        .intersect(splits.get_test_rows(split_df).select("base_id"))
    )
    with pytest.raises(splits.LeakageError, match=f"^{leaked_df.count()} subscribers"):
        splits.require_no_leakage(splits.split_summary(split_df))


def test_publish_split_writes_train_test_and_class_balance(spark, lake):
    valid_rows = make_synthetic_subscribers(300, n_replicas=2)
    split = publish_split(
        lake,
        table(
            spark,
            [*valid_rows, silver_row(customer_id=None), silver_row(churn=None)],
            SILVER,
        ),
    )
    assert_same_rows(
        split.train.union(split.test).select(SILVER.names),
        [row.values() for row in valid_rows],
    )

    for side, summary in collect_by_key(
        lake.report("split_summary").read(), "side"
    ).items():
        labels = collect_column(
            spark.read.parquet(f"{lake['split'].current()}/side={side}"), "churn"
        )
        expected = (
            side,
            len(labels),
            len(labels) // 2,
            sum(labels),
            100 * sum(labels) / len(labels),
            0,
        )
        assert tuple(summary) == pytest.approx(expected)
