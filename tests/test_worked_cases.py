"""Test queries on small synthetic tables against hand-computed results."""

from __future__ import annotations

import logging

import pytest

from holdfast.queries import all_queries
from tests.comparing import assert_same_rows
from tests.data_sets import write_tables
from tests.rows import NAN, raw_row, silver_row

BRONZE_ROWS = [
    raw_row(customer_id="A"),
    raw_row(customer_id="A"),
    raw_row(customer_id="B", total_charges=" "),
    raw_row(customer_id="B", total_charges="1,204.50", tenure="NaN", gender=None),
    raw_row(customer_id=None, total_charges=" 5.5e2 ", senior_citizen=None),
]
SILVER_ROWS = [
    silver_row(customer_id="A-r0", tenure=12.0, monthly_charges=49.5, churn=1),
    silver_row(customer_id="A-r1", tenure=12.2, monthly_charges=50.5, churn=1),
    silver_row(customer_id="B-r0", contract="Two year", senior_citizen=0.99),
    silver_row(
        customer_id="B-r1",
        contract="Two year",
        senior_citizen=1.01,
        monthly_charges=53.0,
        churn=1,
    ),
    silver_row(customer_id="C", monthly_charges=NAN),
    silver_row(customer_id=None, contract=None),
]
CURRENT_ROWS = [
    silver_row(customer_id="X"),
    silver_row(customer_id="Y", contract=None),
    silver_row(customer_id="Z", contract="Three year"),
]
SPLIT_ASSIGNMENT_ROWS = [
    dict(zip(("experiment", "side", "base_id"), entry.split()))
    for entry in (
        "one train A",
        "one train A",
        "one test A",
        "one test Q",
        "two train B",
        "two TEST B",
    )
]
SCORE_ROWS = [
    dict(
        zip(("p_churn", "churn", "contract", "monthly_charges"), values),
        model_name="m",
        tech_support="No",
    )
    for values in [
        (0.3, 1, "One year", 100.0),
        (0.25, 1, "One year", 40.0),
        (0.2, 1, None, NAN),
        (1.0, 0, None, -10.0),
        (0.5, None, "One year", 20.0),
        (1.5, 1, "One year", 999.0),
    ]
]

# Query name -> (filter condition applied to the result, expected rows).
CASES = {
    "contingency_with_churn": (
        "column_name = 'contract'",
        [
            ("contract", "One year", 0, 1, 2, 2, 4 / 3),
            ("contract", "One year", 1, 1, 2, 1, 2 / 3),
            ("contract", "Two year", 0, 1, 1, 2, 2 / 3),
            ("contract", "Two year", 1, 0, 1, 1, 1 / 3),
        ],
    ),
    "duplicate_customer_ids": (
        "true",
        [("A", 2, 1, ""), ("B", 2, 2, "gender,tenure,total_charges")],
    ),
    "numeric_parse_audit": (
        "true",
        [
            ("senior_citizen", None, "null", 1, 20.0),
            ("tenure", "NaN", "not_a_number", 1, 20.0),
            ("total_charges", " ", "blank", 1, 20.0),
            ("total_charges", "1,204.50", "not_a_number", 1, 20.0),
        ],
    ),
    "total_imputation_audit": (
        "true",
        [
            ("given", 3, 1350.0, 250 / 3),
            ("imputed", 1, 500.0, None),
            ("missing", 1, None, None),
        ],
    ),
    "key_uniqueness": ("true", [(6, 6, 4, 4, 1.0, 1.5)]),
    "label_constancy": ("true", [(1, 3), (2, 1)]),
    "replica_noise_check": (
        "true",
        [("A", 2, 49.5, 50.5, True, 2), ("B", 2, 50.0, 53.0, False, 1)],
    ),
    "null_profile": (
        "n_null + n_nan + n_blank > 0",
        [
            ("bronze_subscribers", "customer_id", 5, 1, 0, 0),
            ("bronze_subscribers", "gender", 5, 1, 0, 0),
            ("bronze_subscribers", "senior_citizen", 5, 1, 0, 0),
            ("bronze_subscribers", "total_charges", 5, 0, 0, 1),
            ("silver_subscribers", "customer_id", 6, 1, 0, 0),
            ("silver_subscribers", "contract", 6, 1, 0, 0),
            ("silver_subscribers", "monthly_charges", 6, 0, 1, 0),
        ],
    ),
    "churn_by_category": (
        "column_name IN ('contract', 'senior_citizen')",
        [
            ("contract", "One year", 3, 66.67, 1),
            ("contract", "Two year", 2, 50.0, 2),
            ("contract", None, 1, 0.0, 3),
            ("senior_citizen", "0", 4, 50.0, 1),
            ("senior_citizen", "1", 2, 50.0, 2),
        ],
    ),
    "split_leak_check": (
        "true",
        [("one", 1, 2, 1, 2, False), ("two", 1, 0, 0, 0, True)],
    ),
    "split_class_balance": (
        "true",
        [
            ("one", "train", 1, 2, 1, 100.0),
            ("one", "test", 1, 2, 1, 100.0),
            ("two", "train", 0, 1, 1, 50.0),
            ("two", "train", 1, 1, 1, 50.0),
        ],
    ),
    "missed_churner_profile": (
        "true",
        [
            ("m", "contract", "One year", 1, 1, 0.5),
            ("m", "contract", None, 1, 0, 0.5),
            ("m", "internet_service", None, 2, 1, 1.0),
            ("m", "tech_support", "No", 2, 1, 1.0),
        ],
    ),
    "segment_rate_scores": (
        "true",
        [("X", 3, 2 / 3, 1), ("Y", 1, 0.0, 0), ("Z", 0, 0.5, 1)],
    ),
    "revenue_at_risk": (
        "true",
        [
            ("m", "One year", 3, 2, 160.0, 120.0, 50.0),
            ("m", None, 2, 1, -10.0, -10.0, -10.0),
        ],
    ),
    "score_calibration": (
        "true",
        [
            ("m", 2, 2, 0.225, 1.0, 0.60125),
            ("m", 3, 1, 0.3, 1.0, 0.49),
            ("m", 9, 1, 1.0, 0.0, 1.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = {
        "bronze_subscribers": BRONZE_ROWS,
        "silver_subscribers": SILVER_ROWS,
        "current_subscribers": CURRENT_ROWS,
    }
    return str(
        write_tables(
            tmp_path_factory.mktemp("worked"),
            **tables,
            experiment_lists=SPLIT_ASSIGNMENT_ROWS,
            holdout_scores=SCORE_ROWS,
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, folder, name):
    condition, expected = CASES[name]
    assert_same_rows(all_queries()[name](spark, folder).filter(condition), expected)


def test_table_preview_logs_schema(spark, folder, caplog):
    with caplog.at_level(logging.INFO, "holdfast"):
        assert all_queries()["table_preview"](spark, folder).count() == 5
    (message,) = caplog.messages
    assert message.startswith(
        "columns: customer_id string, gender string, senior_citizen double, "
    )
    assert (
        message.endswith(", total_charges double, churn int")
        and message.count(",") == 20
    )
