"""Histogram and box plot data for tenure, monthly charges and total charges, using deduplicated subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import distributions
from holdfast.queries import sql_fragments as sql
from holdfast.queries.replicas import one_row_per_subscriber
from holdfast.schemas import MEASURE_COLUMNS

_POINTS_CTES = f"""
WITH subscribers AS ({sql.DEDUPLICATED_SUBSCRIBERS}),
points AS (
    SELECT column_name, churn, category AS x FROM {sql.categories("subscribers", MEASURE_COLUMNS)} WHERE isfinite(category))
"""


def _bins_sql(group_keys: str, n_bins: int) -> str:
    return f"""{_POINTS_CTES},
    ranges AS (
        SELECT {group_keys}, count(*) AS n, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS margin,
               min(x) - margin AS lo, max(x) + margin AS hi
        FROM points GROUP BY {group_keys}),
    filled AS (
        SELECT {group_keys}, least(floor({n_bins} * (x - lo) / (hi - lo)), {n_bins - 1}) AS bin_no, count(*) AS n_in_bin
        FROM points JOIN ranges USING ({group_keys}) GROUP BY ALL),
    bins AS (
        SELECT {group_keys}, bin_no::INTEGER AS bin_no, lo + bin_no * (hi - lo) / {n_bins} AS bin_start,
               lo + (bin_no + 1) * (hi - lo) / {n_bins} AS bin_end, coalesce(n_in_bin, 0) AS n_subscribers,
               n_subscribers / (n * (hi - lo) / {n_bins}) AS density
        FROM (SELECT *, unnest(range({n_bins})) AS bin_no FROM ranges) LEFT JOIN filled USING ({group_keys}, bin_no))
    """


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 40 equal-width bins for each column."""
    return distributions.histograms(one_row_per_subscriber(spark, data_dir))


NUMERIC_HISTOGRAM_SQL = (
    f"{_bins_sql('column_name', 40)} SELECT * EXCLUDE (density) FROM bins"
)


def density_histogram_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin density histograms to compare churners with non-churners."""
    return distributions.class_densities(one_row_per_subscriber(spark, data_dir))


DENSITY_HISTOGRAM_BY_CHURN_SQL = (
    f"{_bins_sql('column_name, churn', 30)} SELECT * FROM bins WHERE churn IN (0, 1)"
)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each column."""
    return distributions.box_plots(one_row_per_subscriber(spark, data_dir))


BOXPLOT_STATS_SQL = f"""{_POINTS_CTES},
boxes AS (
    SELECT column_name, count(x) AS n_values, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
           quantile_cont(x, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM (SELECT unnest({list(MEASURE_COLUMNS)}) AS column_name) LEFT JOIN points USING (column_name) GROUP BY column_name)
SELECT column_name, n_values, q1, median_value, q3,
       least(q1, min(x) FILTER (x >= low_fence)) AS whisker_low,
       greatest(q3, max(x) FILTER (x <= high_fence)) AS whisker_high,
       count(*) FILTER (x < low_fence) AS n_low_outliers, count(*) FILTER (x > high_fence) AS n_high_outliers
FROM boxes LEFT JOIN points USING (column_name) GROUP BY column_name, n_values, q1, median_value, q3
"""
