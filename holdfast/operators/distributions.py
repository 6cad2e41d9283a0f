"""Histogram and box plot statistics, computed on the cluster for use with any plotting tool."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from holdfast.functions.numbers import finite_or_null, ratio
from holdfast.functions.outcomes import has_label
from holdfast.operators.ordering import running_totals
from holdfast.operators.profiling import QUARTILES
from holdfast.operators.reshape import aggregate_by_category, fill_missing_column_stats
from holdfast.schemas import MEASURE_COLUMNS
from holdfast.sources.scratch import materialize

IQR_MULTIPLIER = 1.5


def _value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each finite ``value`` in each column."""
    finite_df = df.select(*by, *[finite_or_null(name).alias(name) for name in columns])
    counts = aggregate_by_category(finite_df, columns, count("*").alias("n"), by=by)
    return counts.withColumnRenamed("category", "value").filter(
        col("value").isNotNull()
    )


def _bin_counts(
    df: DataFrame, columns: Sequence[str], n_bins: int, per_class: bool
) -> DataFrame:
    """Count values in equal-width bins over the range of each column, or of each column and churn class."""
    label_cols = ["churn"] if per_class else []
    series_keys = ["column_name", *label_cols]
    value_counts = materialize(
        _value_counts(df.filter(has_label()) if per_class else df, columns, label_cols)
    )

    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = value_counts.groupBy(*series_keys).agg(
        (F.min("value") - margin).alias("lo"), (F.max("value") + margin).alias("hi")
    )
    lo, span = col("lo"), col("hi") - col("lo")
    bin_no = least(
        floor(ratio(n_bins * (col("value") - lo), span)), lit(n_bins - 1)
    ).cast("int")

    # Safe to broadcast and collect at any data size: at most two series per column and n_bins entries per series.
    binned_df = (
        value_counts.join(broadcast(ranges), series_keys)
        .groupBy(*series_keys, "lo", "hi", bin_no.alias("bin_no"))
        .agg(F.sum("n").alias("n"))
        .groupBy(*series_keys, "lo", "hi")
        .agg(map_from_entries(collect_list(struct("bin_no", "n"))).alias("counts"))
    )
    return binned_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(n_bins - 1)))
    ).select(
        *series_keys,
        "bin_no",
        (lo + col("bin_no") * span / n_bins).alias("bin_start"),
        (lo + (col("bin_no") + 1) * span / n_bins).alias("bin_end"),
        zeroifnull(try_element_at("counts", "bin_no")).alias("n_subscribers"),
        (span / n_bins).alias("width"),
    )


def histograms(
    subscribers: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS, n_bins: int = 40
) -> DataFrame:
    """Compute equal-width histograms over each column's range, including empty bins. The last bin is right-closed."""
    return _bin_counts(subscribers, columns, n_bins, per_class=False).drop("width")


def class_densities(
    subscribers: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS, n_bins: int = 30
) -> DataFrame:
    """Compute a density histogram (area 1) per column and churn class, each over its own range."""
    class_size = F.sum("n_subscribers").over(Window.partitionBy("column_name", "churn"))
    bins = _bin_counts(subscribers, columns, n_bins, per_class=True)
    return bins.withColumn(
        "density", ratio("n_subscribers", class_size * col("width"))
    ).drop("width")


def _quantile(probability: float) -> Column:
    """Build a linearly interpolated quantile aggregate over distinct values with cumulative counts."""
    # Use Decimal: in floating point 0.7 * 90 is just under 63, which would make the quantile slightly too low.
    position = lit(Decimal(str(probability))) * (col("total_n") - 1)
    lower, upper = (
        F.min(when(col("running_n") > index, col("value")))
        for index in (floor(position), ceil(position))
    )
    return lower + F.max((position % 1).cast("double")) * (upper - lower)


def _quantiles(
    value_counts: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    cumulative_counts = running_totals(value_counts, ["column_name"], ["value"], ["n"])
    return cumulative_counts.groupBy("column_name").agg(
        F.sum("n").alias("n_values"),
        *[
            _quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ],
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles of each column's finite values, named by the keys of ``probabilities``.

    Avoids Spark's built-in ``percentile``, which holds all distinct values of a column in one task's memory.
    """
    return fill_missing_column_stats(
        _quantiles(_value_counts(df, columns), probabilities),
        columns,
        zero=["n_values"],
    )


def box_plots(
    subscribers: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute exact quartiles, whiskers within the IQR fences, and outlier counts per column."""
    value_counts = materialize(_value_counts(subscribers, columns))
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_low_outlier = value < q1 - IQR_MULTIPLIER * (q3 - q1)
    is_high_outlier = value > q3 + IQR_MULTIPLIER * (q3 - q1)
    box_stats = (
        # The quartiles have one row per column, so they are safe to broadcast.
        value_counts.join(broadcast(_quantiles(value_counts, QUARTILES)), "column_name")
        .groupBy("column_name", "n_values", *QUARTILES)
        .agg(
            least(F.min(when(~is_low_outlier, value)), q1).alias("whisker_low"),
            greatest(F.max(when(~is_high_outlier, value)), q3).alias("whisker_high"),
            F.sum(when(is_low_outlier, col("n"))).alias("n_low_outliers"),
            F.sum(when(is_high_outlier, col("n"))).alias("n_high_outliers"),
        )
    )
    return fill_missing_column_stats(
        box_stats, columns, zero=["n_values", "n_low_outliers", "n_high_outliers"]
    )
