"""Threshold-based classification metrics: confusion matrix, precision, recall and false negative analysis.

Every function takes rows with a score ``p_churn`` and a label ``churn`` and reports per group of ``by``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    struct,
    when,
)

from holdfast.functions.numbers import ratio, ratio_or_zero
from holdfast.functions.outcomes import (
    CANDIDATE_THRESHOLDS,
    OPERATING_THRESHOLD,
    is_churned,
    is_flagged,
    has_label,
    has_score,
    is_predicted_churn,
)
from holdfast.operators.joins import with_group_total
from holdfast.operators.ordering import top_n_per_group
from holdfast.operators.reshape import aggregate_by_category

BY_MODEL = ("model_name",)
PROFILE_COLUMNS = ("contract", "internet_service", "tech_support")


def judged(scores: DataFrame) -> DataFrame:
    """Filter to rows that have both a score and a label, as required for model evaluation."""
    return scores.filter(has_score() & has_label())


def deduplicate_scored_subscribers(
    scores: DataFrame, by: Sequence[str] = BY_MODEL, carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate scored, labeled rows to one per group and non-null ``base_id``.

    Keeps the highest row ordered by score, then label, then the ``carry`` columns. Replicas and duplicates
    add no information about a model and represent no additional subscribers to contact.
    """
    max_record = F.max(struct("p_churn", "churn", *carry)).alias("highest")
    valid_df = judged(scores).filter(col("base_id").isNotNull())
    return (
        valid_df.groupBy(*by, "base_id")
        .agg(max_record)
        .select(*by, "base_id", "highest.*")
    )


def _confusion_counts(predicted: Column) -> list[Column]:
    """Build the TP, FP, FN and TN aggregates. Rows with a null prediction are not counted."""
    actual = is_churned()
    return [
        count_if(predicted & actual).alias("tp"),
        count_if(predicted & ~actual).alias("fp"),
        count_if(~predicted & actual).alias("fn"),
        count_if(~predicted & ~actual).alias("tn"),
    ]


def f1_metrics() -> dict[str, Column]:
    """Build per-class and support-weighted F1 expressions from the confusion matrix counts."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    f1_pos, f1_neg = (
        ratio_or_zero(2 * n_correct, 2 * n_correct + fp + fn) for n_correct in (tp, tn)
    )
    f1_weighted = ratio(f1_pos * (tp + fn) + f1_neg * (tn + fp), tp + fp + fn + tn)
    return {"f1_pos": f1_pos, "f1_neg": f1_neg, "f1_weighted": f1_weighted}


def _positive_class_metrics() -> dict[str, Column]:
    tp = col("tp")
    return {
        "precision_pos": ratio_or_zero(tp, tp + col("fp")),
        "recall_pos": ratio_or_zero(tp, tp + col("fn")),
        "f1_pos": f1_metrics()["f1_pos"],
    }


def confusion(scores: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the confusion matrix and positive-class precision and recall at the neutral threshold."""
    counts = judged(scores).groupBy(*by).agg(*_confusion_counts(is_predicted_churn()))
    return counts.withColumns(_positive_class_metrics()).select(
        *by, "tn", "fp", "fn", "tp", "precision_pos", "recall_pos"
    )


def f1_and_accuracy(scores: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute F1 and accuracy at the neutral threshold, along with the majority-class baseline accuracy."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    n_rows = tp + fp + fn + tn
    return confusion(scores, by).select(
        *by,
        n_rows.alias("n_rows"),
        *[metric.alias(name) for name, metric in f1_metrics().items()],
        ratio(tp + tn, n_rows).alias("accuracy"),
        ratio(greatest(tp + fn, tn + fp), n_rows).alias("majority_accuracy"),
    )


def metrics_at_threshold(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts and metrics at one threshold, and count skipped rows. Supports streaming."""
    is_valid = coalesce(has_score() & has_label(), lit(False))
    count_exprs = _confusion_counts(when(is_valid, is_flagged(threshold)))
    return (
        scores.groupBy(*by)
        .agg(count_if(~is_valid).alias("n_skipped"), *count_exprs)
        .withColumns(_positive_class_metrics())
    )


def sweep_thresholds(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute confusion counts and metrics for every threshold in a single aggregation."""
    count_structs = [
        struct(
            lit(float(threshold)).alias("threshold"),
            *_confusion_counts(is_flagged(threshold)),
        )
        for threshold in thresholds
    ]
    counts = judged(scores).groupBy(*by).agg(array(*count_structs).alias("outcomes"))
    return counts.select(*by, inline_outer("outcomes")).withColumns(
        _positive_class_metrics()
    )


def choose_threshold(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Select the threshold with the best positive-class F1. Ties go to the lowest, to minimize false negatives."""
    best = top_n_per_group(
        sweep_thresholds(scores, by, thresholds), by, [desc("f1_pos"), "threshold"], 1
    )
    return best.select(
        *by,
        "threshold",
        (col("tp") + col("fp")).alias("n_flagged"),
        *_positive_class_metrics(),
    )


def profile_false_negatives(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    columns: Sequence[str] = PROFILE_COLUMNS,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Count false negatives and true positives per category, with each category's share of all false negatives."""
    churned_df = scores.filter(has_score() & is_churned())
    predicted = is_flagged(threshold)
    counts = aggregate_by_category(
        churned_df,
        columns,
        count_if(~predicted).alias("n_missed"),
        count_if(predicted).alias("n_found"),
        by=by,
    )
    totals = with_group_total(counts, [*by, "column_name"], "n_missed", "all_missed")
    return totals.withColumn("missed_share", ratio("n_missed", "all_missed")).drop(
        "all_missed"
    )


def calibration(
    scores: DataFrame, by: Sequence[str] = BY_MODEL, n_bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed churn rate and Brier score per equal-width score bin.

    A threshold can only be interpreted as a probability where the mean score matches the observed rate.
    """
    bin_no = least(floor(col("p_churn") * n_bins), lit(n_bins - 1)).cast("int")
    return (
        judged(scores)
        .groupBy(*by, bin_no.alias("bin_no"))
        .agg(
            count("*").alias("n_rows"),
            avg("p_churn").alias("mean_score"),
            avg("churn").alias("churn_rate"),
            avg((col("p_churn") - col("churn")) ** 2).alias("brier_score"),
        )
    )
