"""Expressions for churn labels, scores and decision thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if

# Losing a subscriber costs more than an unnecessary call, so campaigns use a threshold well below the default.
DEFAULT_THRESHOLD = 0.5
OPERATING_THRESHOLD = 0.30
CANDIDATE_THRESHOLDS = (0.5, 0.4, 0.35, 0.3, 0.25, 0.2)


def is_churned() -> Column:
    """Check whether the subscriber churned."""
    return col("churn") == 1


def has_label() -> Column:
    """Check whether the churn label is 0 or 1."""
    return col("churn").isin(0, 1)


def has_score() -> Column:
    """Check whether ``p_churn`` is in [0, 1]. NaN is excluded because Spark orders it above every number."""
    return col("p_churn").between(0.0, 1.0)


def is_predicted_churn() -> Column:
    """Check whether the classifier predicts churn, meaning the score is strictly above the default threshold."""
    return col("p_churn") > DEFAULT_THRESHOLD


def is_flagged(threshold: float = OPERATING_THRESHOLD) -> Column:
    """Check whether the unrounded score is at or above the operating threshold."""
    return col("p_churn") >= threshold


def churn_counts() -> list[Column]:
    """Return the aggregates used to compute churn rates: ``n_rows`` and ``n_churned``."""
    return [count("*").alias("n_rows"), count_if(is_churned()).alias("n_churned")]
