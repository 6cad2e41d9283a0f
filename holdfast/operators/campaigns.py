"""Retention campaign outputs built from churn scores: analyst predictions, call lists and revenue at risk."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, when, zeroifnull

from holdfast.functions.numbers import finite_or_null, ratio
from holdfast.functions.outcomes import (
    OPERATING_THRESHOLD,
    churn_counts,
    is_flagged,
    has_score,
)
from holdfast.operators.decision_quality import BY_MODEL, deduplicate_scored_subscribers
from holdfast.operators.joins import LookupTable, global_aggregate
from holdfast.operators.ordering import running_totals, top_n_per_group

RATE_SEGMENT = ("contract", "internet_service")


@dataclass(frozen=True)
class RetentionOffer:
    """A retention offer's cost per subscriber, share of churners retained, and retention period in months."""

    cost: float = 50.0
    keeps_share: float = 0.2
    keeps_months: int = 12


def _churn_prediction(threshold: float) -> Column:
    return is_flagged(threshold).cast("int").alias("churn_prediction")


def predictions(
    scores: DataFrame, keep: Sequence[str], threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Return the ``keep`` columns, the score rounded for display, and a prediction based on the unrounded score."""
    return scores.select(
        *keep, F.round("p_churn", 4).alias("churn_proba"), _churn_prediction(threshold)
    )


def call_list(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    size: int = 100,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Return the ``size`` highest-risk flagged subscribers per group, deduplicated by highest score."""
    candidates = scores.filter(
        col("base_id").isNotNull() & has_score() & is_flagged(threshold)
    )
    subscribers = candidates.groupBy(*by, "base_id").agg(
        F.max("p_churn").alias("p_churn")
    )
    return top_n_per_group(subscribers, by, [desc("p_churn"), "base_id"], size).select(
        *by, "rank_no", "base_id", "p_churn"
    )


def revenue_exposure(
    scores: DataFrame,
    by: Sequence[str] = (*BY_MODEL, "contract"),
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Compute total monthly revenue, revenue from flagged subscribers and expected loss per group."""
    charges = zeroifnull(finite_or_null("monthly_charges"))
    return (
        scores.filter(has_score())
        .groupBy(*by)
        .agg(
            count("*").alias("n_scored"),
            count_if(is_flagged(threshold)).alias("n_flagged"),
            F.sum(charges).alias("monthly_revenue"),
            F.sum(when(is_flagged(threshold), charges).otherwise(0.0)).alias(
                "flagged_revenue"
            ),
            F.sum(col("p_churn") * charges).alias("expected_loss"),
        )
    )


def most_profitable_threshold(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    offer: RetentionOffer = RetentionOffer(),
) -> DataFrame:
    """Find the score threshold that maximises the offer's net gain, given the observed outcomes.

    ``net_gain`` is retained revenue minus the cost of one offer per flagged subscriber. If negative, no threshold is profitable.
    """
    scores_with_charges = scores.withColumn(
        "charges", zeroifnull(finite_or_null("monthly_charges"))
    )
    churned_revenue = F.sum(col("churn") * col("charges")).alias("revenue")
    subscribers = deduplicate_scored_subscribers(
        scores_with_charges, by, carry=["charges"]
    )
    totals_by_threshold = subscribers.groupBy(
        *by, col("p_churn").alias("threshold")
    ).agg(*churn_counts(), churned_revenue)
    retained_revenue = col("running_revenue") * offer.keeps_share * offer.keeps_months
    campaigns = running_totals(
        totals_by_threshold, by, [desc("threshold")], ["n_rows", "n_churned", "revenue"]
    ).select(
        *by,
        "threshold",
        col("running_n_rows").alias("n_flagged"),
        ratio("running_n_churned", "total_n_churned").alias("recall_pos"),
        (retained_revenue - col("running_n_rows") * offer.cost).alias("net_gain"),
    )
    return top_n_per_group(campaigns, by, [desc("net_gain"), "n_flagged"], 1).drop(
        "rank_no"
    )


def score_by_segment(
    history: DataFrame,
    subscribers: DataFrame,
    segment_columns: Sequence[str] = RATE_SEGMENT,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Score subscribers by their segment's historical churn rate, using the overall rate for unseen segments."""
    segment_counts = LookupTable(
        history.groupBy(*segment_columns).agg(*churn_counts()), segment_columns
    )
    overall_rate = global_aggregate(
        segment_counts.rows, ratio(F.sum("n_churned"), F.sum("n_rows"))
    )
    scored_df = segment_counts.join(
        subscribers.select("customer_id", *segment_columns), "left"
    ).select(
        "customer_id",
        zeroifnull("n_rows").alias("n_segment_rows"),
        coalesce(ratio("n_churned", "n_rows"), overall_rate).alias("p_churn"),
    )
    return scored_df.select("*", _churn_prediction(threshold))
