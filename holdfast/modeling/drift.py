"""Data drift checks that compare new subscribers with a model's training data before scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, when

from holdfast.functions.numbers import bucketize, percent
from holdfast.modeling.encoding import MODEL_INPUTS
from holdfast.operators.distributions import exact_quantiles
from holdfast.operators.joins import global_aggregate
from holdfast.operators.reshape import (
    aggregate_by_category,
    category_counts,
    union_by_name,
)

CONTINUOUS_INPUTS = ("tenure", "monthly_charges", "avg_monthly_spend")
DECILES = {f"decile_{number}": number / 10 for number in range(1, 10)}

# Conventional thresholds for the population stability index (PSI).
PSI_STABLE_THRESHOLD = 0.1
PSI_SHIFTED_THRESHOLD = 0.25


def find_unseen_values(
    reference_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the values in ``current_df``, including null, that do not occur in ``reference_df``."""
    known = category_counts(reference_df, columns)
    unseen = category_counts(current_df, columns).join(
        known, ["column_name", "category"], "left_anti"
    )
    return unseen.withColumn(
        "pct", percent("n_rows", global_aggregate(current_df, count("*")))
    )


def population_stability(reference_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare two feature tables, returning the population stability index ``psi`` and a verdict per model input.

    Continuous inputs are binned at the reference deciles; other inputs get one bin per value. Null has its own
    bin. Counts are smoothed by adding 0.5, so that a bin that is empty on one side has a finite contribution.
    """
    # Collects only one row of bin edges per continuous input.
    edges = (
        exact_quantiles(reference_df, CONTINUOUS_INPUTS, DECILES)
        .select("column_name", *DECILES)
        .collect()
    )
    deciles = {
        name: bucketize(name, splits, range(len(splits) + 1)) for name, *splits in edges
    }
    combined = union_by_name(
        {"history": reference_df, "newcomers": current_df}, "population"
    ).withColumns(deciles)
    binned = combined.withColumns(
        {name: col(name).cast("string") for name in MODEL_INPUTS}
    )
    is_reference = col("population") == "history"
    bins = aggregate_by_category(
        binned,
        MODEL_INPUTS,
        count_if(is_reference).alias("old"),
        count_if(~is_reference).alias("new"),
    )

    # The sum of (p - q) * ln(p / q) over proportions equals this difference of weighted means over counts,
    # which avoids a join with the totals.
    old, new = col("old") + 0.5, col("new") + 0.5
    psi = F.sum(new * log(new / old)) / F.sum(new) - F.sum(
        old * log(new / old)
    ) / F.sum(old)
    verdict = (
        when(psi < PSI_STABLE_THRESHOLD, "stable")
        .when(psi < PSI_SHIFTED_THRESHOLD, "drifting")
        .otherwise("shifted")
    )
    return bins.groupBy("column_name").agg(
        count("*").alias("n_bins"), psi.alias("psi"), verdict.alias("verdict")
    )
