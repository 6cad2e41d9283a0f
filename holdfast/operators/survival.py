"""Survival analysis of subscriber retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, exp, log1p, when

from holdfast.functions.numbers import round_to_int
from holdfast.functions.outcomes import churn_counts, has_label
from holdfast.operators.ordering import running_totals


def retention_curves(
    subscribers: DataFrame, by: Sequence[str] = ("contract",)
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of retention beyond each month of tenure, per group.

    A churn rate per tenure bucket ignores that long-tenured subscribers also survived the early months.
    Here each subscriber is at risk in every month up to their tenure, and ``hazard`` is the fraction of those
    at risk who churned in that month. Months in which no tenure ends are omitted.
    """
    valid_df = subscribers.withColumn("month", round_to_int("tenure")).filter(
        has_label() & (col("month") >= 0)
    )
    counts = running_totals(
        valid_df.groupBy(*by, "month").agg(*churn_counts()),
        by,
        [desc("month")],
        ["n_rows"],
    )
    at_risk = counts.select(
        *by, "month", col("running_n_rows").alias("n_at_risk"), "n_churned"
    )

    # Multiply the survival probabilities by summing their logs. Only a group's last probability can be zero.
    hazard = col("n_churned") / col("n_at_risk")
    log_survival = running_totals(
        at_risk.withColumn("log_share", log1p(-hazard)), by, ["month"], ["log_share"]
    )
    retention = when(hazard < 1, exp("running_log_share")).otherwise(0.0)
    return log_survival.select(
        *at_risk.columns, hazard.alias("hazard"), retention.alias("retention")
    )
