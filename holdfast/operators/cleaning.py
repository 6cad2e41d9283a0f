"""Clean raw string data into typed Silver rows. Each rule is skipped if its columns are missing."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from holdfast.functions.numbers import finite_or_null, indicator, parse_number
from holdfast.functions.text import (
    empty_as_null,
    equals_ignore_case,
    snake_case_name,
    sql_name,
)
from holdfast.operators.duplicates import distinct_rows
from holdfast.schemas import (
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    SchemaError,
    existing_columns,
)


def normalise_names(rows: DataFrame) -> DataFrame:
    """Rename all columns to snake_case. Raise ``SchemaError`` if the resulting names collide."""
    names = [snake_case_name(name) for name in rows.columns]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise SchemaError(
            f"several columns would be named {', '.join(duplicate_names)}"
        )
    return rows.toDF(*names)


def empty_text_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching a CSV round trip. Whitespace and case are preserved."""
    return rows.withColumns(
        {name: empty_as_null(name) for name, dtype in rows.dtypes if dtype == "string"}
    )


def is_empty_row(rows: DataFrame) -> Column:
    """Return a predicate that is true when every column of ``rows`` is null."""
    return expr(" AND ".join(f"{sql_name(name)} IS NULL" for name in rows.columns))


def drop_empty_rows(rows: DataFrame) -> DataFrame:
    """Drop the rows that are null in every column."""
    return rows.filter(~is_empty_row(rows))


def parse_numbers(
    rows: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Cast string or numeric ``columns`` to double. Unparseable and non-finite values become null."""
    dtypes = dict(rows.dtypes)
    return rows.withColumns(
        {
            name: (
                parse_number(name) if dtypes[name] == "string" else finite_or_null(name)
            )
            for name in existing_columns(rows, columns)
        }
    )


def label_of(column_name: str, strict: bool = False) -> Column:
    """Encode "yes" as 1 and anything else as 0, ignoring case. If ``strict``, only "no" is 0 and unknown values are null."""
    if strict:
        return when(equals_ignore_case(column_name, "yes"), 1).when(
            equals_ignore_case(column_name, "no"), 0
        )
    return indicator(equals_ignore_case(column_name, "yes"))


def encode_label(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Encode a string ``churn`` column as 1 or 0. Already encoded labels are unchanged, so this is idempotent."""
    if dict(rows.dtypes).get("churn") != "string":
        return rows
    return rows.withColumn("churn", label_of("churn", strict))


def estimated_total_charges() -> Column:
    """Estimate total charges as tenure multiplied by the current monthly charge."""
    # Adding 0.0 normalises -0.0 to 0.0, which streaming state would otherwise treat as distinct values.
    return col("tenure") * col("monthly_charges") + 0.0


def impute_total(rows: DataFrame) -> DataFrame:
    """Impute missing ``total_charges`` from tenure and monthly charges."""
    if len(existing_columns(rows, MEASURE_COLUMNS)) < len(MEASURE_COLUMNS):
        return rows
    return rows.withColumn(
        "total_charges", coalesce("total_charges", estimated_total_charges())
    )


def cast_and_impute(rows: DataFrame, strict_label: bool = False) -> DataFrame:
    """Parse the numeric columns, encode the label and impute ``total_charges``."""
    return (
        rows.transform(parse_numbers)
        .transform(encode_label, strict_label)
        .transform(impute_total)
    )


def apply_row_cleaning_rules(
    raw_df: DataFrame, strict_label: bool = False
) -> DataFrame:
    """Apply all row-level cleaning rules to a batch or streaming DataFrame.

    Empty rows must be dropped before label encoding, after which no row is null in every column.
    """
    normalised_df = raw_df.transform(normalise_names).transform(empty_text_to_null)
    return cast_and_impute(drop_empty_rows(normalised_df), strict_label)


def clean(raw_df: DataFrame, strict_label: bool = False) -> DataFrame:
    """Clean and deduplicate a raw table to produce Silver rows."""
    cleaned_df = apply_row_cleaning_rules(raw_df, strict_label)
    # The string columns, including the id, distinguish most rows without parsing any numeric columns.
    return distinct_rows(
        cleaned_df,
        screen_by=[name for name, dtype in cleaned_df.dtypes if dtype == "string"],
    )
