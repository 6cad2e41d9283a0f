"""Silver-to-Gold feature engineering. The transformations need no shuffle, so they support batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, when

from holdfast.functions.ids import base_id
from holdfast.functions.numbers import bucketize, count_true, round_to_int
from holdfast.functions.text import equals_ignore_case
from holdfast.operators.cleaning import parse_numbers
from holdfast.schemas import (
    GOLD_COLUMNS,
    MEASURE_COLUMNS,
    SERVICES,
    existing_columns,
    require_columns,
)

# Inclusive upper bounds (in months) and labels of the tenure buckets.
TENURE_EDGES = (12, 24, 48)
TENURE_BUCKETS = ("0-1y", "1-2y", "2-4y", "4y+")


def tenure_bucket(labels: Sequence = TENURE_BUCKETS) -> Column:
    """Return the tenure bucket. Missing tenure is assigned to the last bucket."""
    return bucketize("tenure", TENURE_EDGES, labels, missing=labels[-1])


def senior_flag() -> Column:
    """Round ``senior_citizen`` back to an integer to remove the noise added by amplification."""
    return round_to_int("senior_citizen")


def avg_monthly_spend() -> Column:
    """Divide total charges by tenure, falling back to monthly charges if tenure is null or not positive."""
    return when(col("tenure") > 0, try_divide("total_charges", "tenure")).otherwise(
        col("monthly_charges")
    )


def num_services(services: Sequence[str] = SERVICES) -> Column:
    """Count the optional services the subscriber has."""
    return count_true([equals_ignore_case(name, "yes") for name in services])


def gold_features(silver: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build one feature row per Silver row, appending the ``carry`` passthrough columns.

    Only ``customer_id`` is required. Features whose input columns are missing are skipped.
    """
    require_columns(silver, ["customer_id"])
    services = existing_columns(silver, SERVICES)
    feature_specs = {
        "base_id": (["customer_id"], base_id()),
        "senior_citizen": (["senior_citizen"], senior_flag()),
        "tenure_bucket": (["tenure"], tenure_bucket()),
        "avg_monthly_spend": (MEASURE_COLUMNS, avg_monthly_spend()),
        "num_services": (services or SERVICES, num_services(services)),
    }
    feature_exprs = {
        name: expr
        for name, (inputs, expr) in feature_specs.items()
        if set(inputs) <= set(silver.columns)
    }
    features_df = parse_numbers(silver).withColumns(feature_exprs)
    return features_df.select(*existing_columns(features_df, GOLD_COLUMNS), *carry)
