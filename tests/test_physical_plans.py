"""Tests for physical plan properties that matter at scale but are not visible in results on small data."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from holdfast.operators.amplify import amplify
from holdfast.operators.changes import upsert
from holdfast.operators.cleaning import clean
from holdfast.operators.features import gold_features
from holdfast.operators.kpis import kpi_table
from holdfast.operators.splits import labelled_rows, split_by_subscriber
from holdfast.operators.validation import validate_rows
from holdfast.queries import all_queries
from holdfast.schemas import SILVER, UPDATES
from holdfast.sources.tables import DECLARED_SCHEMAS, read_tables
from tests.rows import silver_row, table, update_row, write_parquet


def _get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _count_plan_nodes(node_pattern: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan, re.MULTILINE))


def _get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.fixture(scope="module")
def tables(spark, small_tables) -> dict[str, DataFrame]:
    return read_tables(spark, str(small_tables), *DECLARED_SCHEMAS)


@pytest.fixture(scope="module")
def plan_of(spark, small_tables):
    """Return a function that maps a query name to its physical plan."""
    return lambda name: _get_physical_plan(
        all_queries()[name](spark, str(small_tables))
    )


def test_features_splits_and_validation_use_no_shuffles_or_python_udfs(tables):
    silver = tables["silver_subscribers"]
    validated = validate_rows(tables["bronze_subscribers"], tables["allowed_values"])
    for df in (
        gold_features(silver),
        split_by_subscriber(labelled_rows(silver)),
        validated,
    ):
        assert not re.search("Exchange|Python|Arrow", _get_physical_plan(df))


def test_cleaning_shuffles_once_after_map_side_deduplication(tables):
    plan = _get_physical_plan(clean(tables["bronze_subscribers"]))
    assert re.findall(r"^\(\d+\) (HashAggregate|Exchange)", plan, re.MULTILINE) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_kpi_column_pruning_propagates_through_gold_features(tables):
    plan = _get_physical_plan(kpi_table(gold_features(tables["silver_subscribers"])))
    assert _get_scanned_columns(plan) == {"contract", "monthly_charges", "churn"}


def test_amplify_plan_size_is_independent_of_factor(tables):
    small, large = (
        _get_physical_plan(amplify(tables["source_subscribers"], factor))
        for factor in (2, 100_000)
    )
    assert _count_plan_nodes(r"\w+", small) == _count_plan_nodes(r"\w+", large)


def test_small_upsert_uses_broadcast_anti_join(tables):
    result = upsert(tables["silver_subscribers"], tables["subscriber_updates"])
    assert "BroadcastHashJoin LeftAnti" in _get_physical_plan(result.rows)


def test_large_upsert_joins_only_files_with_updated_keys(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    for part in range(4):
        rows = [silver_row(customer_id=f"{part}-{n}") for n in range(10)]
        write_parquet(tmp_path / f"part {part}.parquet", rows, SILVER)
    merged = upsert(
        spark.read.parquet(str(tmp_path)),
        table(spark, [update_row(1, customer_id="2-5")], UPDATES),
    ).rows
    assert len(merged.collect()) == 40
    leaves = merged._jdf.queryExecution().executedPlan().collectLeaves()
    scan_metrics = [
        leaves.apply(n).metrics()
        for n in range(leaves.size())
        if "parquet" in leaves.apply(n).nodeName()
    ]
    assert [metrics.apply("numFiles").value() for metrics in scan_metrics] == [1, 3]


@pytest.mark.parametrize(
    "name",
    [
        "approx_auc_by_contract",
        "approx_distinct_profile",
        "approx_quantile_summary",
        "cardinality_profile",
        "describe_numeric",
        "key_uniqueness",
        "pearson_matrix",
        "service_consistency_check",
        "stage_audit",
        "threshold_sweep",
    ],
)
def test_multi_column_and_multi_threshold_queries_use_single_scan(plan_of, name):
    assert _count_plan_nodes("Scan parquet", plan_of(name)) == 1


def test_invalid_score_filters_are_pushed_down(plan_of):
    plan = plan_of("threshold_sweep")
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(p_churn,1.0\).*In\(churn", plan
    )
    assert _get_scanned_columns(plan) == {"model_name", "p_churn", "churn"}


@pytest.mark.parametrize(
    "name", ["one_row_per_subscriber", "replica_noise_check", "label_constancy"]
)
def test_per_subscriber_queries_use_partial_aggregation(plan_of, name):
    plan = plan_of(name)
    assert "partial_" in plan and not re.search("Window|collect_", plan)


def test_top_n_queries_apply_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 100, Partial", plan_of("retention_call_list"))
    assert "TakeOrderedAndProject" in plan_of("table_preview")
