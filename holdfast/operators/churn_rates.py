"""Class distribution and churn rates by category, derived feature and risk profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, count_if, desc

from holdfast.functions.numbers import (
    count_true,
    finite_or_null,
    percent,
    ratio,
    rounded_percent,
)
from holdfast.functions.outcomes import churn_counts, is_churned
from holdfast.operators.features import senior_flag
from holdfast.operators.joins import global_aggregate
from holdfast.operators.ordering import rank_within
from holdfast.operators.reshape import aggregate_by_category
from holdfast.schemas import CATEGORICAL_COLUMNS

# Columns whose churn rate varies most by category, shown as bar charts in the exploratory analysis.
CHART_COLUMNS = (
    "contract",
    "internet_service",
    "payment_method",
    "online_security",
    "tech_support",
    "paperless_billing",
)


def risk_factor_conditions() -> dict[str, Column]:
    """Return the churn risk factors as named predicates on Silver rows."""
    return {
        "first_year": finite_or_null("tenure") <= 12,
        "monthly_contract": col("contract") == "Month-to-month",
        "electronic_check": col("payment_method") == "Electronic check",
        "fiber": col("internet_service") == "Fiber optic",
        "no_support": col("tech_support") == "No",
        "senior": senior_flag() == 1,
        "no_household": (col("partner") == "No") & (col("dependents") == "No"),
    }


def group_shares(
    df: DataFrame, by: Sequence[str], count_as: str = "n_rows", decimals: int = 2
) -> DataFrame:
    """Return each group's row count and ``pct``, its rounded percentage of all rows."""
    counts = df.groupBy(*by).agg(count("*").alias(count_as))
    return counts.withColumn(
        "pct",
        rounded_percent(count_as, global_aggregate(counts, F.sum(count_as)), decimals),
    )


def rates_by_senior_flag(silver_df: DataFrame) -> DataFrame:
    """Compute the churn rate and the number of distinct noisy raw values per cleaned senior flag."""
    raw_value_counts = (
        silver_df.groupBy("senior_citizen")
        .agg(*churn_counts())
        .withColumn("senior_flag", senior_flag())
    )
    return raw_value_counts.groupBy("senior_flag").agg(
        F.sum("n_rows").alias("n_rows"),
        count("senior_flag").alias("n_raw_values"),
        rounded_percent(F.sum("n_churned"), F.sum("n_rows")).alias("churn_pct"),
    )


def ranked_category_rates(
    silver_df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Compute the rounded churn percentage per category, including null, ranked within each column."""
    if "senior_citizen" in columns:
        silver_df = silver_df.withColumn("senior_citizen", senior_flag().cast("string"))
    rates = aggregate_by_category(silver_df, columns, *churn_counts()).select(
        "column_name",
        "category",
        "n_rows",
        rounded_percent("n_churned", "n_rows").alias("churn_pct"),
    )
    return rank_within(
        rates, ["column_name"], [desc("churn_pct"), asc_nulls_last("category")]
    )


def subscriber_category_rates(
    subscribers: DataFrame, columns: Sequence[str] = CHART_COLUMNS
) -> DataFrame:
    """Compute the churn percentage per non-null category of each column. Expects one row per subscriber."""
    counts = aggregate_by_category(subscribers, columns, *churn_counts()).filter(
        col("category").isNotNull()
    )
    return counts.withColumn(
        "churn_pct", percent("n_churned", "n_rows")
    ).withColumnRenamed("n_rows", "n_subscribers")


def rates_by_feature(
    features: DataFrame, by: Sequence[str] = ("tenure_bucket", "num_services")
) -> DataFrame:
    """Compute the churn rate and mean monthly spend per combination of Gold features."""
    return features.groupBy(*by).agg(
        count("*").alias("n_rows"),
        percent(count_if(is_churned()), count("*")).alias("churn_pct"),
        avg("avg_monthly_spend").alias("mean_spend"),
    )


def rates_by_risk_factor_count(silver_df: DataFrame) -> DataFrame:
    """Compute the churn rate by number of risk factors, and its lift over the overall churn rate."""
    counts = silver_df.groupBy(
        count_true(list(risk_factor_conditions().values())).alias("n_traits")
    ).agg(*churn_counts())
    churn_pct = percent("n_churned", "n_rows")
    overall_churn_pct = global_aggregate(
        counts, percent(F.sum("n_churned"), F.sum("n_rows"))
    )
    return counts.withColumns(
        {"churn_pct": churn_pct, "lift": ratio(churn_pct, overall_churn_pct)}
    )
