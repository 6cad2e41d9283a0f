"""Prediction and campaign queries for analysts and retention teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import campaigns
from holdfast.plans.publishing import publish_predictions
from holdfast.queries import sql_fragments as sql
from holdfast.sources.tables import read_table, read_tables
from holdfast.sources.zones import session_lake


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw scores to the analyst-facing table, with the predicted label at the operating threshold."""
    return publish_predictions(
        session_lake(spark), read_table(spark, data_dir, "holdout_scores")
    )


PREDICTION_TABLE_SQL = """
SELECT model_name, base_id, churn, round(p_churn::VARCHAR::DECIMAL(38, 30), 4)::DOUBLE AS churn_proba,
       (p_churn >= 0.3)::INTEGER AS churn_prediction
FROM holdout_scores WHERE p_churn BETWEEN 0 AND 1
"""


def retention_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 flagged subscribers by churn probability for each model."""
    return campaigns.call_list(read_table(spark, data_dir, "holdout_scores"))


RETENTION_CALL_LIST_SQL = """
SELECT model_name,
       (row_number() OVER (PARTITION BY model_name ORDER BY max(p_churn) DESC, base_id))::INTEGER AS rank_no,
       base_id, max(p_churn) AS p_churn
FROM holdout_scores WHERE base_id IS NOT NULL AND p_churn BETWEEN 0.3 AND 1
GROUP BY model_name, base_id QUALIFY rank_no <= 100
"""


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged subscriber counts and monthly revenue at risk by model and contract."""
    return campaigns.revenue_exposure(read_table(spark, data_dir, "holdout_scores"))


REVENUE_AT_RISK_SQL = f"""
SELECT model_name, contract, count(*) AS n_scored, count(*) FILTER (p_churn >= 0.3) AS n_flagged,
       sum(charges) AS monthly_revenue, coalesce(sum(charges) FILTER (p_churn >= 0.3), 0) AS flagged_revenue,
       sum(p_churn * charges) AS expected_loss
FROM (SELECT *, coalesce({sql.finite_or_null("monthly_charges")}, 0) AS charges FROM holdout_scores)
WHERE p_churn BETWEEN 0 AND 1 GROUP BY model_name, contract
"""


def campaign_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's most profitable threshold for an offer that costs 50 and retains 20% of churners for a year."""
    return campaigns.most_profitable_threshold(
        read_table(spark, data_dir, "holdout_scores")
    )


CAMPAIGN_THRESHOLD_SQL = f"""
WITH subscribers AS ({sql.VALID_SUBSCRIBER_SCORES}),
campaigns AS (
    SELECT DISTINCT model_name, p_churn AS threshold, count(*) OVER falling AS n_flagged,
           {sql.safe_divide("sum(churn) OVER falling", "sum(churn) OVER (PARTITION BY model_name)")} AS recall_pos,
           sum(churn * coalesce({sql.finite_or_null("monthly_charges")}, 0) * 0.2 * 12 - 50) OVER falling AS net_gain
    FROM subscribers WINDOW falling AS (PARTITION BY model_name ORDER BY p_churn DESC))
FROM campaigns QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY net_gain DESC, n_flagged) = 1
"""


def segment_rate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new subscribers by their segment's historical churn rate, as a baseline for the models."""
    history, subscribers = read_tables(
        spark, data_dir, "silver_subscribers", "current_subscribers"
    ).values()
    return campaigns.score_by_segment(history, subscribers)


SEGMENT_RATE_SCORES_SQL = f"""
WITH segments AS (
    SELECT contract, internet_service, count(*) AS n_rows, {sql.safe_divide(sql.N_CHURNED, "count(*)")} AS rate
    FROM silver_subscribers GROUP BY contract, internet_service),
scores AS (
    SELECT customer_id, coalesce(n_rows, 0) AS n_segment_rows,
           coalesce(rate, (SELECT {sql.safe_divide(sql.N_CHURNED, "count(*)")} FROM silver_subscribers)) AS p_churn
    FROM current_subscribers subscribers LEFT JOIN segments
      ON subscribers.contract IS NOT DISTINCT FROM segments.contract
     AND subscribers.internet_service IS NOT DISTINCT FROM segments.internet_service)
SELECT *, (p_churn >= 0.3)::INTEGER AS churn_prediction FROM scores
"""
