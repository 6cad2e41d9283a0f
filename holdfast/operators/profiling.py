"""Column profiles. Each covers all its columns in one pass and returns one row per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnan,
    isnull,
    lit,
    percentile_approx,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from holdfast.functions.numbers import (
    finite_or_null,
    is_number,
    parse_integer,
    percent,
    ratio,
    round_half_up,
)
from holdfast.functions.outcomes import churn_counts
from holdfast.functions.text import is_blank, named
from holdfast.operators.ordering import top_n_per_group
from holdfast.operators.reshape import (
    aggregate_by_category,
    aggregate_by_column,
    category_counts,
    melt,
    fill_missing_column_stats,
)
from holdfast.schemas import CATEGORICAL_COLUMNS, MEASURE_COLUMNS

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
_FLOAT_TYPES = ("float", "double")

# A sketch of 2**14 hashes is exact up to that many values and has a standard error of 0.8% beyond.
_DISTINCT_SKETCH_BITS = 14


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, nulls last. Unlike ``show``, this is deterministic."""
    top_rows = top_n_per_group(
        df, [], [named(name).asc_nulls_last() for name in df.columns], n
    )
    return top_rows.select(col("rank_no").alias("row_no"), *map(named, df.columns))


def missing_values(df: DataFrame) -> DataFrame:
    """Count nulls, NaNs and blank strings separately for each column."""
    n_rows = count("*").alias("n_rows")
    zero = lit(0).cast("bigint")

    def count_missing(name: str, dtype: str) -> list[Column]:
        return [
            n_rows,
            count_if(isnull(named(name))).alias("n_null"),
            (count_if(isnan(named(name))) if dtype in _FLOAT_TYPES else zero).alias(
                "n_nan"
            ),
            (count_if(is_blank(name)) if dtype == "string" else zero).alias("n_blank"),
        ]

    return aggregate_by_column(
        df, {name: count_missing(name, dtype) for name, dtype in df.dtypes}
    )


def inferred_types(raw: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, with value counts per type."""
    value = col("value")
    type_names = ("empty", "integer", "decimal", "other")
    empty, integer, decimal, other = range(len(type_names))
    type_code = (
        # Whitespace, signs, decimal points and digits all sort before ":", so alphabetic values skip the regex.
        when(value >= ":", other)
        .when(value.isNull() | is_blank("value"), empty)
        .when(~value.contains(".") & parse_integer("value").isNotNull(), integer)
        .when(is_number("value"), decimal)
        .otherwise(other)
    )
    counts = (
        melt(raw, raw.columns)
        .groupBy("column_name", type_code.alias("kind"))
        .count()
        .groupBy("column_name")
        .agg(
            *[
                F.sum(when(col("kind") == code, col("count"))).alias(f"n_{name}")
                for code, name in enumerate(type_names)
            ]
        )
    )
    inferred_type = (
        when(col("n_other") > 0, "string")
        .when(col("n_decimal") > 0, "double")
        .when(col("n_integer") > 0, "bigint")
        .otherwise("string")
    )
    return fill_missing_column_stats(
        counts, raw.columns, zero=counts.columns[1:]
    ).withColumn("inferred_type", inferred_type)


def describe(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column's finite values."""

    def build_summary_stats(value: Column) -> list[Column]:
        return [
            count(value).alias("n_values"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        ]

    return aggregate_by_column(
        df, {name: build_summary_stats(finite_or_null(name)) for name in columns}
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact min and max of each column's finite values, and quartiles to within ``rank_error``."""

    def build_five_number_summary(value: Column) -> list[Column]:
        quartiles = percentile_approx(
            value, list(QUARTILES.values()), round(1 / rank_error)
        )
        return [
            count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max(value).alias("max_value"),
        ]

    return aggregate_by_column(
        df, {name: build_five_number_summary(finite_or_null(name)) for name in columns}
    )


def cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values per column."""
    strings_df = df.select([named(name).cast("string").alias(name) for name in columns])
    counts = (
        category_counts(strings_df, columns)
        .groupBy("column_name")
        .agg(count("category").alias("n_distinct"))
    )
    return fill_missing_column_stats(counts, columns, zero=["n_distinct"])


def approximate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the number of distinct values per column, ignoring null, NaN and infinite values.

    Only one small sketch per task is shuffled. A theta sketch keeps the smallest hashes, so its
    estimate is independent of row order.
    """
    dtypes = dict(df.dtypes)

    def estimate_cardinality(value: Column) -> list[Column]:
        # Hash first so that all data types are supported and empty strings are counted as values.
        sketch = theta_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _DISTINCT_SKETCH_BITS
        )
        return [
            count(value).alias("n_values"),
            theta_sketch_estimate(sketch).alias("approx_distinct"),
        ]

    finite_df = df.withColumns(
        {name: finite_or_null(name) for name in columns if dtypes[name] in _FLOAT_TYPES}
    )
    return aggregate_by_column(
        finite_df, {name: estimate_cardinality(named(name)) for name in columns}
    )


def round_senior_flag(silver: DataFrame) -> DataFrame:
    """Round ``senior_citizen`` to remove noise, keeping it as a double."""
    if "senior_citizen" not in silver.columns:
        return silver
    return silver.withColumn("senior_citizen", round_half_up("senior_citizen"))


def column_overview(silver: DataFrame) -> DataFrame:
    """Profile each column: missing and distinct counts, min/mean/max for measures, and churn gap for categoricals.

    The gap is the highest minus the lowest churn percentage among the column's values.
    """
    string_cols = [name for name, dtype in silver.dtypes if dtype == "string"]
    numeric_cols = [name for name in silver.columns if name not in string_cols]
    finite_df = round_senior_flag(silver).withColumns(
        {name: finite_or_null(name) for name in numeric_cols}
    )
    string_counts = aggregate_by_category(
        silver, string_cols, *churn_counts()
    ).withColumnRenamed("category", "text")
    numeric_counts = aggregate_by_category(
        finite_df, numeric_cols, *churn_counts()
    ).withColumnRenamed("category", "number")
    value_counts = string_counts.unionByName(numeric_counts, allowMissingColumns=True)

    has_value = col("text").isNotNull() | col("number").isNotNull()
    measure = when(col("column_name").isin(*MEASURE_COLUMNS), col("number"))
    churn_pct = when(
        has_value & col("column_name").isin(*CATEGORICAL_COLUMNS),
        percent("n_churned", "n_rows"),
    )
    n_non_null = F.sum(when(has_value, col("n_rows")).otherwise(0))
    overview = value_counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - n_non_null).alias("n_missing"),
        count_if(has_value).alias("n_distinct"),
        F.min(measure).alias("min_value"),
        ratio(F.sum(measure * col("n_rows")), n_non_null).alias("mean_value"),
        F.max(measure).alias("max_value"),
        (F.max(churn_pct) - F.min(churn_pct)).alias("churn_gap_pct"),
    )
    return fill_missing_column_stats(
        overview, silver.columns, zero=["n_rows", "n_missing", "n_distinct"]
    )
