"""Data profiling queries: previews, missing values, summary statistics, quantiles and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import profiling
from holdfast.operators.distributions import exact_quantiles
from holdfast.operators.replicas import with_base_id
from holdfast.operators.reshape import union_by_name
from holdfast.plans.reports import explore, inspect_table
from holdfast.queries import sql_fragments as sql
from holdfast.schemas import (
    CATEGORICAL_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    SUBSCRIBER_COLUMNS,
)
from holdfast.sources.tables import (
    DECLARED_SCHEMAS,
    read_table,
    read_tables,
    table_path,
)
from holdfast.sources.zones import scratch_lake

_SUMMARY_QUANTILES = {"min_value": 0.0, **profiling.QUARTILES, "max_value": 1.0}
_PROFILED_TABLES = ("bronze_subscribers", "silver_subscribers")
_FINITE_SILVER = f"""(SELECT * REPLACE (round({sql.finite_or_null("senior_citizen")}) AS senior_citizen,
    {sql.comma_separated(f"{sql.finite_or_null(name)} AS {name}" for name in MEASURE_COLUMNS)}) FROM silver_subscribers)"""


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the Silver schema and return a deterministic five-row preview."""
    return inspect_table(read_table(spark, data_dir, "silver_subscribers"))


TABLE_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY {sql.comma_separated(f"{name} NULLS LAST" for name in SUBSCRIBER_COLUMNS)}))::INTEGER
           AS row_no, *
FROM silver_subscribers QUALIFY row_no <= 5
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, NaNs and blank strings per column, before and after cleaning."""
    tables = read_tables(spark, data_dir, *_PROFILED_TABLES)
    return union_by_name(
        {name: profiling.missing_values(df) for name, df in tables.items()},
        "table_name",
    )


def _missing_values_sql(table: str) -> str:
    dtypes = {
        field.name: field.dataType.simpleString() for field in DECLARED_SCHEMAS[table]
    }
    return sql.union_all(
        dtypes,
        lambda name: f"""
            SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
                   count(*) - count({name}) AS n_null,
                   count(*) FILTER ({f"isnan({name})" if dtypes[name] == "double" else "false"}) AS n_nan,
                   count(*) FILTER ({sql.blank(name) if dtypes[name] == "string" else "false"}) AS n_blank
            FROM {table}""",
    )


NULL_PROFILE_SQL = sql.union_all(_PROFILED_TABLES, _missing_values_sql)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of tenure, monthly charges and total charges."""
    return profiling.describe(read_table(spark, data_dir, "silver_subscribers"))


DESCRIBE_NUMERIC_SQL = sql.union_all(
    MEASURE_COLUMNS,
    lambda name: f"""
        SELECT '{name}' AS column_name, count({name}) AS n_values, avg({name}) AS mean_value,
               stddev_samp({name}) AS stddev_value, min({name}) AS min_value, max({name}) AS max_value
        FROM {_FINITE_SILVER}""",
)


def approx_quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate five-number summary of the numeric columns as a cheap range check."""
    return profiling.approximate_quartiles(
        read_table(spark, data_dir, "silver_subscribers"), NUMERIC_COLUMNS
    )


def exact_quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of the numeric columns for published reports."""
    return exact_quantiles(
        read_table(spark, data_dir, "silver_subscribers"),
        NUMERIC_COLUMNS,
        _SUMMARY_QUANTILES,
    )


EXACT_QUANTILE_SUMMARY_SQL = sql.union_all(
    NUMERIC_COLUMNS,
    lambda name: f"""
        SELECT '{name}' AS column_name, count(x) AS n_values,
               {sql.comma_separated(f"quantile_cont(x, {prob}) AS {alias}" for alias, prob in _SUMMARY_QUANTILES.items())}
        FROM (SELECT {sql.finite_or_null(name)} AS x FROM silver_subscribers)""",
)


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per categorical column to detect noise or inconsistent spelling."""
    silver_df = profiling.round_senior_flag(
        read_table(spark, data_dir, "silver_subscribers")
    )
    return profiling.cardinalities(silver_df, CATEGORICAL_COLUMNS)


CARDINALITY_PROFILE_SQL = sql.union_all(
    CATEGORICAL_COLUMNS,
    lambda name: f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS n_distinct FROM {_FINITE_SILVER}",
)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for the ID and numeric columns, where exact counts are expensive."""
    silver_df = with_base_id(read_table(spark, data_dir, "silver_subscribers"))
    return profiling.approximate_cardinalities(
        silver_df, ["customer_id", "base_id", *NUMERIC_COLUMNS]
    )


def explore_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis, write its reports, and return an overview with one row per column."""
    return explore(
        scratch_lake(spark, silver=table_path(data_dir, "silver_subscribers"))
    )["column_overview"]


def _overview_sql(name: str) -> str:
    measure = name if name in MEASURE_COLUMNS else "NULL::DOUBLE"
    churn_gap = f"""(SELECT max(pct) - min(pct) FROM (
        SELECT 100 * {sql.safe_divide(sql.N_CHURNED, "count(*)")} AS pct
        FROM {_FINITE_SILVER} WHERE {name} IS NOT NULL GROUP BY {name}))"""
    return f"""
        SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_missing,
               count(DISTINCT {name}) AS n_distinct, min({measure}) AS min_value, avg({measure}) AS mean_value,
               max({measure}) AS max_value, {churn_gap if name in CATEGORICAL_COLUMNS else "NULL::DOUBLE"} AS churn_gap_pct
        FROM {_FINITE_SILVER}"""


EXPLORE_SILVER_SQL = sql.union_all(SUBSCRIBER_COLUMNS, _overview_sql)
