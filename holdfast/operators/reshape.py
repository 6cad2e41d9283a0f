"""Reshaping helpers that process many columns in one pass, rather than running one job per column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType

from holdfast.functions.text import named


def create_small_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records, such as column names or model coefficients."""
    fields = StructType.fromDDL(schema)
    columns = list(zip(*records)) or [[] for _ in fields]
    # Given Arrow data, Spark builds a local relation of known size and starts no Python workers.
    return spark.createDataFrame(pa.table(dict(zip(fields.names, columns))), fields)


def _stack(df: DataFrame, columns: Sequence[str], value_col: str) -> DataFrame:
    return df.select(
        "*", posexplode(array(*map(named, columns))).alias("_position", value_col)
    )


def _column_name(columns: Sequence[str]) -> Column:
    return lit(list(columns))[col("_position")].alias("column_name")


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and ``value``. The columns must have the same type."""
    return _stack(df, columns, "value").select(_column_name(columns), *keep, "value")


def aggregate_by_category(
    df: DataFrame, columns: Sequence[str], *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per ``by``, ``column_name`` and ``category`` (the column's value, which may be null).

    Partial aggregation means that each task shuffles one row per category instead of every input row.
    """
    aggregated = (
        _stack(df, columns, "category")
        .groupBy(*by, "_position", "category")
        .agg(*aggregates)
    )
    return aggregated.select(
        *by, _column_name(columns), *aggregated.columns[len(by) + 1 :]
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name`` and ``category``."""
    return aggregate_by_category(df, columns, count("*").alias("n_rows"))


def aggregate_by_column(
    df: DataFrame, aggregates: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute one row of aggregates per ``column_name`` in a single pass, even if the input is empty."""
    summaries = [
        struct(lit(name).alias("column_name"), *exprs)
        for name, exprs in aggregates.items()
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def fill_missing_column_stats(
    summary: DataFrame, columns: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Add a summary row for each missing ``column_name``, with 0 in the ``zero`` columns and null elsewhere."""
    names = create_small_table(
        summary.sparkSession, [(name,) for name in columns], "column_name string"
    )
    full_summary = names.join(broadcast(summary), "column_name", "left")
    return full_summary.fillna(0, list(zero)) if zero else full_summary


def union_by_name(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union tables by column name, prepending ``source_column`` with the name of each row's source table."""
    combined, *others = [
        df.select(lit(name).alias(source_column), "*") for name, df in tables.items()
    ]
    for other in others:
        combined = combined.unionByName(other, allowMissingColumns=True)
    return combined
