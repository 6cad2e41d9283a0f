"""Row-level validation against the schema rules."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, size, split, when

from holdfast.functions.numbers import parse_number
from holdfast.functions.text import is_blank, concat_matching_names
from holdfast.operators.joins import LookupTable
from holdfast.operators.reshape import aggregate_by_column, category_counts
from holdfast.schemas import (
    NUMERIC_COLUMNS,
    SERVICES,
    SUBSCRIBER_COLUMNS,
    TEXT_CATEGORICAL_COLUMNS,
    require_columns,
)
from holdfast.sources.scratch import materialize

ENUM_COLUMNS = (*TEXT_CATEGORICAL_COLUMNS, "churn")
MAX_INLINE_VALUES = 10_000

# Maps each dependent column to its parent service and the sentinel value expected without that service.
SERVICE_DEPENDENCIES = {
    "multiple_lines": ("phone_service", "No phone service"),
    **dict.fromkeys(SERVICES, ("internet_service", "No internet service")),
}


def _valid_flag_name(name: str) -> str:
    return f"_passes_{name}"


def _check_value_sets(
    raw: DataFrame, allowed_values: DataFrame, max_inline: int
) -> DataFrame:
    """Add a validity flag per enum column, using ``isin`` for short allowlists and joins for long ones."""
    allowlist = allowed_values.select("column_name", "allowed_value")
    collected = allowlist.limit(max_inline + 1).collect()
    if len(collected) <= max_inline:
        value_sets = defaultdict(list)
        for name, value in collected:
            value_sets[name].append(value)
        return raw.withColumns(
            {
                _valid_flag_name(name): col(name).isin(value_sets[name])
                for name in ENUM_COLUMNS
            }
        )

    # Keep only the allowed values present in the data, which usually makes the lookups small enough to broadcast.
    observed_values = category_counts(raw, ENUM_COLUMNS).withColumnRenamed(
        "category", "allowed_value"
    )
    valid_values = materialize(
        observed_values.join(allowlist, allowlist.columns, "left_semi")
    )
    for name in ENUM_COLUMNS:
        values = valid_values.filter(col("column_name") == name)
        flags = values.select(
            col("allowed_value").alias(name), lit(True).alias(_valid_flag_name(name))
        )
        raw = LookupTable(flags, [name]).join(raw, "left")
    return raw


def validate_rows(
    raw: DataFrame, allowed_values: DataFrame, max_inline: int = MAX_INLINE_VALUES
) -> DataFrame:
    """Validate raw rows, adding ``failed_columns``, ``n_failed`` and ``verdict`` ("accepted" or "quarantined").

    The id must not be blank. Numeric columns must parse and be non-negative, though ``total_charges`` may be blank.
    All other columns must contain one of their ``allowed_values``.
    """
    require_columns(raw, SUBSCRIBER_COLUMNS)
    rules: dict[str, Column] = {
        name: parse_number(name) >= 0 for name in NUMERIC_COLUMNS
    }
    rules["customer_id"] = ~is_blank("customer_id")
    rules["total_charges"] |= col("total_charges").isNull() | is_blank("total_charges")
    flagged_df = _check_value_sets(raw, allowed_values, max_inline).withColumns(
        {_valid_flag_name(name): rule for name, rule in rules.items()}
    )

    failures = {
        name: expr(f"{_valid_flag_name(name)} IS NOT TRUE")
        for name in SUBSCRIBER_COLUMNS
    }
    is_valid = col("failed_columns") == ""
    return flagged_df.select(
        *raw.columns, concat_matching_names(failures).alias("failed_columns")
    ).withColumns(
        {
            "n_failed": when(is_valid, 0).otherwise(size(split("failed_columns", ","))),
            "verdict": when(is_valid, "accepted").otherwise("quarantined"),
        }
    )


def service_consistency(silver: DataFrame) -> DataFrame:
    """For each dependent column, count the rows that are inconsistent with its parent service."""

    def count_violations(name: str, parent: str, sentinel: str) -> list[Column]:
        is_unsubscribed = col(parent) == "No"
        has_sentinel = col(name) == sentinel
        return [
            lit(parent).alias("parent_column"),
            count_if(is_unsubscribed.isNotNull() & has_sentinel.isNotNull()).alias(
                "n_checked"
            ),
            count_if(is_unsubscribed & ~has_sentinel).alias("n_marker_missing"),
            count_if(has_sentinel & ~is_unsubscribed).alias("n_marker_unexpected"),
        ]

    return aggregate_by_column(
        silver,
        {
            name: count_violations(name, *dep)
            for name, dep in SERVICE_DEPENDENCIES.items()
        },
    )
