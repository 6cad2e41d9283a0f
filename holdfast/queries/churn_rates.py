"""Class balance and churn rates by category, derived feature, risk profile and month of tenure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import churn_rates
from holdfast.operators.features import gold_features
from holdfast.operators.survival import retention_curves
from holdfast.queries import sql_fragments as sql
from holdfast.queries.replicas import one_row_per_subscriber
from holdfast.schemas import CATEGORICAL_COLUMNS
from holdfast.sources.tables import read_table

_SENIOR_FLAG = "TRY_CAST(round(senior_citizen) AS INTEGER)"
_CHURN_PCT = f"100 * {sql.safe_divide(sql.N_CHURNED, 'count(*)')}"
_ROUNDED_CHURN_PCT = sql.rounded_percent(sql.N_CHURNED, "count(*)")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the churn label over all Silver rows."""
    return churn_rates.group_shares(
        read_table(spark, data_dir, "silver_subscribers"), ["churn"]
    )


LABEL_DISTRIBUTION_SQL = f"""
SELECT churn, count(*) AS n_rows, {sql.rounded_percent("count(*)", "sum(count(*)) OVER ()")} AS pct
FROM silver_subscribers GROUP BY churn
"""


def subscriber_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution over deduplicated subscribers, so replicas do not bias it."""
    subscribers = one_row_per_subscriber(spark, data_dir)
    return churn_rates.group_shares(
        subscribers, ["churn"], count_as="n_subscribers", decimals=1
    )


SUBSCRIBER_LABEL_SHARE_SQL = f"""
SELECT churn, count(*) AS n_subscribers, {sql.rounded_percent("count(*)", "sum(count(*)) OVER ()", 10)} AS pct
FROM ({sql.DEDUPLICATED_SUBSCRIBERS}) GROUP BY churn
"""


def churn_by_senior_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the senior flag to remove amplification noise, then compare senior and non-senior churn rates."""
    return churn_rates.rates_by_senior_flag(
        read_table(spark, data_dir, "silver_subscribers")
    )


CHURN_BY_SENIOR_FLAG_SQL = f"""
SELECT senior_flag, count(*) AS n_rows,
       count(DISTINCT senior_citizen) FILTER (senior_flag IS NOT NULL) AS n_raw_values,
       {_ROUNDED_CHURN_PCT} AS churn_pct
FROM (SELECT {_SENIOR_FLAG} AS senior_flag, * FROM silver_subscribers) GROUP BY senior_flag
"""


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories of each demographic, service and account column by churn rate."""
    return churn_rates.ranked_category_rates(
        read_table(spark, data_dir, "silver_subscribers")
    )


CHURN_BY_CATEGORY_SQL = f"""
WITH silver AS (SELECT * REPLACE ({_SENIOR_FLAG}::VARCHAR AS senior_citizen) FROM silver_subscribers)
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY churn_pct DESC, category NULLS LAST))::INTEGER
              AS rank_no
FROM (SELECT column_name, category, count(*) AS n_rows, {_ROUNDED_CHURN_PCT} AS churn_pct
      FROM {sql.categories("silver", CATEGORICAL_COLUMNS)} GROUP BY column_name, category)
"""


def subscriber_churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data: churn rate by category for the six strongest predictors, over deduplicated subscribers."""
    return churn_rates.subscriber_category_rates(
        one_row_per_subscriber(spark, data_dir)
    )


SUBSCRIBER_CHURN_BY_CATEGORY_SQL = f"""
WITH subscribers AS ({sql.DEDUPLICATED_SUBSCRIBERS})
SELECT column_name, category, count(*) AS n_subscribers, {sql.N_CHURNED} AS n_churned, {_CHURN_PCT} AS churn_pct
FROM {sql.categories("subscribers", [
    "contract", "internet_service", "payment_method", "online_security", "tech_support", "paperless_billing"])}
WHERE category IS NOT NULL GROUP BY column_name, category
"""


def churn_by_derived_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn and spend by tenure bucket and service count to check that these features are predictive."""
    return churn_rates.rates_by_feature(
        gold_features(read_table(spark, data_dir, "silver_subscribers"))
    )


CHURN_BY_DERIVED_FEATURE_SQL = f"""
SELECT tenure_bucket, num_services, count(*) AS n_rows, {_CHURN_PCT} AS churn_pct, avg(avg_monthly_spend) AS mean_spend
FROM ({sql.features("silver_subscribers")}) GROUP BY tenure_bucket, num_services
"""


def churn_by_risk_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and lift by the number of risk factors a subscriber has."""
    return churn_rates.rates_by_risk_factor_count(
        read_table(spark, data_dir, "silver_subscribers")
    )


CHURN_BY_RISK_TRAITS_SQL = f"""
WITH traits AS (
    SELECT churn, len([trait FOR trait IN [
        {sql.finite_or_null("tenure")} <= 12, contract = 'Month-to-month', payment_method = 'Electronic check',
        internet_service = 'Fiber optic', tech_support = 'No', senior_citizen >= 0.5 AND senior_citizen < 1.5,
        partner = 'No' AND dependents = 'No'] IF trait])::INTEGER AS n_traits
    FROM silver_subscribers)
SELECT n_traits, count(*) AS n_rows, {sql.N_CHURNED} AS n_churned, {_CHURN_PCT} AS churn_pct,
       {sql.safe_divide(_CHURN_PCT, f"(SELECT {_CHURN_PCT} FROM traits)")} AS lift
FROM traits GROUP BY n_traits
"""


def retention_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention curves by contract: the share of subscribers retained beyond each month of tenure."""
    return retention_curves(one_row_per_subscriber(spark, data_dir))


RETENTION_BY_TENURE_SQL = f"""
WITH months AS (
    SELECT contract, TRY_CAST(round(tenure) AS INTEGER) AS month,
           (sum(count(*)) OVER (PARTITION BY contract ORDER BY month DESC))::BIGINT AS n_at_risk,
           {sql.N_CHURNED} AS n_churned
    FROM ({sql.DEDUPLICATED_SUBSCRIBERS}) WHERE month >= 0 AND churn IN (0, 1) GROUP BY contract, month)
SELECT *, n_churned / n_at_risk AS hazard, product(1 - hazard) OVER (PARTITION BY contract ORDER BY month) AS retention
FROM months
"""
