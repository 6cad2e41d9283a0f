"""Tests for raw-to-Silver cleaning, Gold feature engineering and KPI aggregation."""

from __future__ import annotations

import pytest

from holdfast.operators.cleaning import clean, normalise_names
from holdfast.operators.features import gold_features
from holdfast.operators.kpis import sort_by_churn_desc, kpi_table, segment_kpis
from holdfast.schemas import GOLD_COLUMNS, RAW, SERVICES, SILVER, SchemaError
from tests.comparing import assert_same_rows
from tests.rows import (
    INF,
    NAN,
    collect_column,
    collect_by_key,
    raw_row,
    silver_row,
    table,
)


def _get_cleaned_values(spark, column, row_overrides, **options) -> list:
    """Build one raw row per set of overrides and return the cleaned values of ``column``."""
    raw_df = table(
        spark,
        [
            raw_row(customer_id=f"{i:02d}", **overrides)
            for i, overrides in enumerate(row_overrides)
        ],
        RAW,
    )
    return collect_column(clean(raw_df, **options).orderBy("customer_id"), column)


def _get_feature_values(spark, column, row_overrides) -> list:
    return collect_column(
        gold_features(
            table(
                spark, [silver_row(**overrides) for overrides in row_overrides], SILVER
            )
        ),
        column,
    )


def test_valid_row_is_cast_to_silver_schema(spark):
    silver_df = clean(table(spark, [raw_row()], RAW))
    assert silver_df.schema.simpleString() == SILVER.simpleString()
    assert silver_df.first().asDict() == silver_row()


def test_column_names_become_snake_case_and_collisions_raise(spark):
    df = spark.range(1).select("id", "id")
    assert clean(df.toDF("customerID", "Plan v1.2")).columns == [
        "customer_id",
        "plan_v1.2",
    ]
    with pytest.raises(SchemaError, match="total_charges"):
        normalise_names(df.toDF("TotalCharges", "Total Charges"))


def test_unknown_labels_default_to_no_churn_unless_strict(spark):
    labels = [
        {"churn": label} for label in ("Yes", "YES", "no", None, " Yes ", "1", "true")
    ]
    assert _get_cleaned_values(spark, "churn", labels) == [1, 1, 0, 0, 0, 0, 0]
    assert _get_cleaned_values(spark, "churn", labels, strict_label=True) == [
        1,
        1,
        0,
        None,
        None,
        None,
        None,
    ]


def test_imputes_only_missing_total_charges(spark):
    row_overrides = [
        {"total_charges": total} for total in ("-7", "0", " ", None, "1,204.50")
    ]
    row_overrides += [
        {"total_charges": " ", "tenure": tenure} for tenure in ("0", "N/A")
    ]
    assert _get_cleaned_values(spark, "total_charges", row_overrides) == [
        -7.0,
        0.0,
        500.0,
        500.0,
        500.0,
        0.0,
        None,
    ]


def test_drops_empty_rows_before_defaulting_label(spark):
    rows = [dict.fromkeys(RAW.names), dict.fromkeys(RAW.names, ""), {"tenure": "N/A"}]
    assert_same_rows(clean(table(spark, rows, RAW)), [(*[None] * 20, 0)])


def test_deduplicates_after_casting(spark):
    variants = [
        raw_row(),
        raw_row(),
        raw_row(tenure=" 1e1", churn="never"),
        raw_row(contract="one year"),
    ]
    assert sorted(collect_column(clean(table(spark, variants, RAW)), "contract")) == [
        "One year",
        "one year",
    ]


def test_clean_is_idempotent(spark, odd_tables):
    silver_df = clean(
        spark.read.parquet(str(odd_tables / "bronze_subscribers.parquet"))
    )
    assert_same_rows(clean(silver_df), silver_df)


def test_skips_rules_for_missing_columns(spark):
    raw_df = table(
        spark,
        [("A", " ", "3")],
        "customerID string, TotalCharges string, tenure string",
    )
    assert_same_rows(clean(raw_df), [("A", None, 3.0)])


def test_feature_columns_match_declared_order(spark):
    assert tuple(gold_features(table(spark, [], SILVER)).columns) == GOLD_COLUMNS


def test_tenure_buckets_include_upper_bound(spark):
    cases = {
        -1.0: "0-1y",
        12.0: "0-1y",
        12.01: "1-2y",
        24.0: "1-2y",
        48.0: "2-4y",
        48.01: "4y+",
    }
    cases |= dict.fromkeys([None, NAN, -INF], "4y+")
    assert _get_feature_values(
        spark, "tenure_bucket", [{"tenure": tenure} for tenure in cases]
    ) == list(cases.values())


def test_avg_spend_falls_back_to_monthly_charges_without_positive_tenure(spark):
    row_overrides = [
        {},
        {"tenure": 0.0},
        {"tenure": -2.0},
        {"tenure": None},
        {"tenure": NAN},
        {"total_charges": None},
    ]
    assert _get_feature_values(spark, "avg_monthly_spend", row_overrides) == [
        40.0,
        50.0,
        50.0,
        50.0,
        50.0,
        None,
    ]


def test_num_services_counts_only_unpadded_yes_ignoring_case(spark):
    cases = [
        ["Yes"] * 6,
        ["No internet service"] * 6,
        ["yes", "YES", " Yes", None, "No", "1"],
    ]
    assert _get_feature_values(
        spark, "num_services", [dict(zip(SERVICES, values)) for values in cases]
    ) == [6, 0, 2]


def test_features_require_only_customer_id(spark):
    silver_df = table(
        spark, [silver_row(customer_id="A-r3", tech_support="Yes")], SILVER
    )
    features_df = gold_features(
        silver_df.select("customer_id", "tech_support", "total_charges")
    )
    assert features_df.columns == [
        "base_id",
        "customer_id",
        "tech_support",
        "num_services",
    ]
    assert_same_rows(features_df, [("A", "A-r3", "Yes", 1)])
    with pytest.raises(SchemaError, match="customer_id"):
        gold_features(silver_df.drop("customer_id"))


@pytest.fixture
def features(spark):
    rows = [
        silver_row(churn=1, monthly_charges=10.0),
        silver_row(monthly_charges=20.01),
        silver_row(monthly_charges=NAN, tenure=60.0),
        silver_row(contract=None, churn=1, monthly_charges=None),
        silver_row(contract="Two year", churn=1),
    ]
    return gold_features(table(spark, rows, SILVER))


def test_kpis_sort_by_churn_descending_then_by_name(features):
    expected = [
        ("Two year", 1, 100.0, 50.0),
        (None, 1, 100.0, None),
        ("One year", 3, 33.33, 15.01),
    ]
    assert sort_by_churn_desc(kpi_table(features)).collect() == expected


def test_kpi_table_handles_missing_columns(features):
    assert_same_rows(
        kpi_table(features.drop("contract", "monthly_charges")),
        [("0-1y", 4, 75.0), ("4y+", 1, 0.0)],
    )
    unlabelled_kpis_df = kpi_table(features.drop("churn"))
    assert (unlabelled_kpis_df.dtypes, unlabelled_kpis_df.count()) == (
        kpi_table(features).dtypes,
        0,
    )
    with pytest.raises(SchemaError, match="contract, tenure_bucket"):
        kpi_table(features.drop("contract", "tenure_bucket"))


def test_segment_kpis_distinguish_subtotal_from_null_group(features):
    null_contract_rows = collect_by_key(
        segment_kpis(features, ["contract"]).filter("contract IS NULL"), "grouped_by"
    )
    assert {
        grouping_set: row.n_rows for grouping_set, row in null_contract_rows.items()
    } == {"all": 5, "contract": 1}
