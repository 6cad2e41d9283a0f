"""Numeric expressions that return null instead of failing on invalid input, with ANSI mode on or off."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    rint,
    try_divide,
    try_mod,
    when,
)

from holdfast.functions.text import sql_name

# In Java regexes \s is ASCII whitespace, and \z, unlike $, does not match before a trailing newline.
_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_SHORT_UNSIGNED_DECIMAL_PATTERN = r"\A[0-9]{1,20}+(?:\.[0-9]*+)?\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _finite_sql(name: str) -> str:
    value_sql = f"try_cast({sql_name(name)} AS DOUBLE)"
    # x - x is positive zero for a finite x and NaN otherwise.
    return f"nanvl({value_sql} + ({value_sql} - {value_sql}), NULL)"


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, mapping NaN and infinities to null and negative zero to zero."""
    return expr(_finite_sql(name))


def parse_number(name: str) -> Column:
    """Parse decimal strings as finite doubles, allowing a sign, exponent and surrounding whitespace; null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``12d`` and hexadecimal forms.
    """
    col_sql = sql_name(name)
    return expr(
        f"""CASE WHEN {col_sql} RLIKE r'{_SHORT_UNSIGNED_DECIMAL_PATTERN}' THEN try_cast({col_sql} AS DOUBLE)
                 WHEN {col_sql} RLIKE r'{_DECIMAL_PATTERN}' THEN {_finite_sql(name)} END"""
    )


def is_number(name: str) -> Column:
    """Check whether ``parse_number`` accepts the string. Short unsigned decimals are matched without a cast."""
    return (
        expr(f"{sql_name(name)} RLIKE r'{_SHORT_UNSIGNED_DECIMAL_PATTERN}'")
        | parse_number(name).isNotNull()
    )


def parse_integer(name: str) -> Column:
    """Parse strings as signed 64-bit integers, allowing surrounding whitespace; null if invalid."""
    col_sql = sql_name(name)
    return expr(
        f"CASE WHEN {col_sql} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({col_sql} AS BIGINT) END"
    )


def round_half_up(name: str) -> Column:
    """Round to the nearest integer as a double, with ties away from zero; null if the value is not finite.

    Equivalent to ``round``, which is slower because it converts every value to a decimal.
    """
    value = _finite_sql(name)
    return expr(
        f"if(abs({value} - rint({value})) = 0.5, {value} + sign({value}) / 2, rint({value}) + 0)"
    )


def round_to_int(name: str) -> Column:
    """Round to a 32-bit integer, with ties away from zero; null if the value is not finite or overflows."""
    return round_half_up(name).try_cast("int")


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to [lower, upper]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(ratio(numerator, denominator), lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` unrounded, or null if the denominator is 0."""
    return ratio(_to_column(numerator) * 100.0, denominator)


def rounded_percent(
    numerator: Column | str, denominator: Column | str, decimals: int = 2
) -> Column:
    """Return one count as a percentage of another, rounded half up in integer arithmetic so ties are exact."""
    scale = 10**decimals
    divisor = _to_column(denominator) * 2
    dividend = _to_column(numerator) * (200 * scale) + _to_column(denominator)
    return rint(ratio(dividend - try_mod(dividend, divisor), divisor)) / scale


def bucketize(
    name: str, edges: Sequence[float], labels: Sequence, missing: object = None
) -> Column:
    """Map values to bucket labels using ``edges`` as inclusive upper bounds. The last bucket is unbounded.

    Null, NaN and infinite values map to ``missing``.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("bucketize needs one more label than edges")
    value = finite_or_null(name)
    bucket = when(value.isNull(), missing)
    for edge, label in zip(edges, labels):
        bucket = bucket.when(value <= edge, label)
    return bucket.otherwise(labels[-1])


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def count_true(conditions: Sequence[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((indicator(condition) for condition in conditions), lit(0))


def number_array(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal from one SQL expression, since ``lit`` would make a Py4J call per element."""
    return expr(f"array({', '.join(map(repr, values))})").cast(f"array<{element_type}>")
