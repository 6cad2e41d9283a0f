"""Ranking metrics for churn scores: ROC and precision-recall curves, AUC, and lift.

Every function takes rows with a score ``p_churn`` and a label ``churn``, ignores rows where either is
invalid, and groups its results by the ``by`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    sqrt,
    var_samp,
    when,
    zeroifnull,
)

from holdfast.functions.numbers import clamp, number_array, ratio
from holdfast.functions.outcomes import is_churned, is_predicted_churn
from holdfast.operators.decision_quality import (
    BY_MODEL,
    f1_metrics,
    judged,
    deduplicate_scored_subscribers,
)
from holdfast.operators.joins import LookupTable
from holdfast.operators.ordering import running_totals
from holdfast.sources.scratch import materialize

_SKETCH_POINTS = 1_000
_SKETCH_ACCURACY = 2_000


def counts_by_threshold(scores: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return class counts per group and distinct score, so that tied rows form a single point on the curves.

    ``pos`` and ``neg`` count the churned and retained rows with that score, ``tp`` and ``fp`` those with at
    least that score, and ``total_pos`` and ``total_neg`` those in the whole group.
    """
    score_counts = (
        judged(scores)
        .groupBy(*by, "p_churn")
        .agg(count_if(is_churned()).alias("pos"), count_if(~is_churned()).alias("neg"))
    )
    totals = running_totals(score_counts, by, [desc("p_churn")], ["pos", "neg"])
    return totals.withColumnsRenamed({"running_pos": "tp", "running_neg": "fp"})


def _precision() -> Column:
    return col("tp") / (col("tp") + col("fp"))


def _n_rows() -> Column:
    return F.sum(col("pos") + col("neg"))


def _n_higher() -> Column:
    return col("tp") + col("fp") - col("pos") - col("neg")


def _area_under_roc() -> Column:
    """Compute AUC-ROC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    concordant_pairs = F.sum(col("neg") * (col("tp") - col("pos") / 2))
    return ratio(concordant_pairs, F.sum("pos").cast("double") * F.sum("neg"))


def _area_under_pr() -> Column:
    """Compute AUC-PR by the trapezoidal rule, deriving the previous threshold's precision from the current row."""
    previous_precision = coalesce(
        ratio(col("tp") - col("pos"), _n_higher()), _precision()
    )
    return ratio(
        F.sum(col("pos") * (previous_precision + _precision()) / 2), F.sum("pos")
    )


def curve_points(
    threshold_counts: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return the ROC and precision-recall curve points from the output of ``counts_by_threshold``."""
    return threshold_counts.select(
        *by,
        col("p_churn").alias("threshold"),
        "tp",
        "fp",
        ratio("tp", "total_pos").alias("tpr"),
        ratio("fp", "total_neg").alias("fpr"),
        _precision().alias("precision_pos"),
    )


def summarise_metrics(
    threshold_counts: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute the model comparison metrics (AUC-ROC, AUC-PR, weighted F1) from ``counts_by_threshold`` output."""
    predicted = is_predicted_churn().cast("int")
    totals = threshold_counts.groupBy(*by).agg(
        zeroifnull(_n_rows()).alias("n_rows"),
        ratio(F.sum("pos"), _n_rows()).alias("churn_rate"),
        _area_under_roc().alias("auc_roc"),
        _area_under_pr().alias("auc_pr"),
        F.sum(predicted * col("pos")).alias("tp"),
        F.sum(predicted * col("neg")).alias("fp"),
        F.sum((1 - predicted) * col("pos")).alias("fn"),
        F.sum((1 - predicted) * col("neg")).alias("tn"),
    )
    return totals.select(
        *by,
        "n_rows",
        "churn_rate",
        "auc_roc",
        "auc_pr",
        f1_metrics()["f1_weighted"].alias("f1_weighted"),
    )


def compute_auc_roc(scores: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the exact AUC-ROC, counting ties as half. The AUC is null if either class is empty."""
    return (
        counts_by_threshold(scores, by)
        .groupBy(*by)
        .agg(
            F.sum("pos").alias("n_pos"),
            F.sum("neg").alias("n_neg"),
            _area_under_roc().alias("auc_roc"),
        )
    )


def roc_interval(
    scores: DataFrame, by: Sequence[str] = BY_MODEL, confidence: float = 0.95
) -> DataFrame:
    """Compute AUC-ROC over deduplicated subscribers, with DeLong's standard error and confidence interval.

    The standard error is null unless each class has at least two subscribers.
    """
    threshold_counts = counts_by_threshold(
        deduplicate_scored_subscribers(scores, by), by
    )

    def variance_of_mean(placement: Column, count_col: str) -> Column:
        n = F.sum(count_col)
        mean, mean_square = (
            ratio(F.sum(col(count_col) * value), n)
            for value in (placement, placement**2)
        )
        return ratio(greatest(mean_square - mean**2, lit(0.0)), n - 1)

    # A row's placement value is the fraction of the other class that scores higher, counting ties as half.
    pos_variance = variance_of_mean(
        ratio(col("fp") - col("neg") / 2, "total_neg"), "pos"
    )
    neg_variance = variance_of_mean(
        ratio(col("tp") - col("pos") / 2, "total_pos"), "neg"
    )
    std_error = when(_area_under_roc().isNotNull(), sqrt(pos_variance + neg_variance))
    estimates = threshold_counts.groupBy(*by).agg(
        _area_under_roc().alias("auc_roc"), std_error.alias("standard_error")
    )
    auc = col("auc_roc")
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * col("standard_error")
    return estimates.withColumns(
        {"auc_low": clamp(auc - margin, 0, 1), "auc_high": clamp(auc + margin, 0, 1)}
    )


def compare_auc_roc(scores: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compare each model's AUC-ROC with the best other model (``rival``) using DeLong's paired test.

    Each pair is compared on the deduplicated subscribers that both models scored, with matching labels. Their errors
    then largely cancel, so the difference (``lead``) can be significant even if their confidence intervals overlap.
    A model is omitted if it shares no churned or no retained subscriber with its ``rival``.
    """
    subscribers = materialize(deduplicate_scored_subscribers(scores))
    aucs = compute_auc_roc(subscribers).filter(col("auc_roc").isNotNull())
    top_models = [
        row.model_name
        for row in aucs.orderBy(F.round("auc_roc", 12).desc(), "model_name").take(2)
    ]
    best, second = (lit(name).cast("string") for name in [*top_models, None, None][:2])
    paired = subscribers.withColumn(
        "rival", when(col("model_name") == best, second).otherwise(best)
    ).join(
        subscribers.toDF("rival", "base_id", "p_rival", "churn"),
        ["rival", "base_id", "churn"],
    )
    pair_keys = ["model_name", "rival"]
    both_scores = posexplode(array("p_churn", "p_rival")).alias("side", "p_churn")
    stacked_scores = materialize(
        paired.select(*pair_keys, "base_id", "churn", both_scores)
    )

    # A subscriber's placement value is the fraction of the other class that the model ranks correctly against it.
    placements = counts_by_threshold(stacked_scores, ["model_name", "side"]).select(
        "model_name",
        "side",
        "p_churn",
        (1 - ratio(col("fp") - col("neg") / 2, "total_neg")).alias("as_leaver"),
        ratio(col("tp") - col("pos") / 2, "total_pos").alias("as_stayer"),
    )
    placement = when(is_churned(), col("as_leaver")).otherwise(col("as_stayer"))
    joined = LookupTable(placements, ["model_name", "side", "p_churn"]).join(
        stacked_scores
    )
    diffs = joined.groupBy(*pair_keys, "churn", "base_id").agg(
        F.sum(placement * (1 - 2 * col("side"))).alias("gap")
    )
    class_stats = diffs.groupBy(*pair_keys, "churn").agg(
        count("*").alias("n"),
        avg("gap").alias("gap"),
        (var_samp("gap") / count("*")).alias("variance"),
    )
    auc_diffs = class_stats.groupBy(*pair_keys).agg(
        F.sum("n").alias("n_subscribers"),
        avg("gap").alias("lead"),
        when(count("variance") == 2, sqrt(F.sum("variance"))).alias("standard_error"),
    )
    is_significant = F.abs("lead") > NormalDist().inv_cdf((1 + confidence) / 2) * col(
        "standard_error"
    )
    return auc_diffs.filter(col("lead").isNotNull()).withColumn(
        "is_real", is_significant
    )


def compute_auc_pr(scores: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the exact AUC-PR along with ``base_rate``, the AUC-PR of a random classifier."""
    return (
        counts_by_threshold(scores, by)
        .groupBy(*by)
        .agg(
            _n_rows().alias("n_rows"),
            ratio(F.sum("pos"), _n_rows()).alias("base_rate"),
            _area_under_pr().alias("auc_pr"),
        )
    )


def approximate_auc_roc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate AUC-ROC to within 0.002 in a single pass that shuffles only quantile sketches.

    Each class is summarised by 1,000 quantiles. This shifts its CDF by at most 0.0005, and the sketch
    adds at most the same error, however tightly the scores are clustered. Fixed bins would not
    guarantee this bound.
    """
    quantile_levels = number_array(
        [(i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS)], "double"
    )
    pos_quantiles, neg_quantiles = (
        percentile_approx(
            when(in_class, col("p_churn")), quantile_levels, _SKETCH_ACCURACY
        )
        for in_class in (is_churned(), ~is_churned())
    )
    group_keys = [*by, "n_pos", "n_neg"]
    sketches = (
        judged(scores)
        .groupBy(*by)
        .agg(
            count_if(is_churned()).alias("n_pos"),
            count_if(~is_churned()).alias("n_neg"),
            concat(pos_quantiles, neg_quantiles).alias("points"),
        )
    )
    # From here on, each group has at most 2,000 rows.
    threshold_counts = (
        sketches.select(*group_keys, posexplode_outer("points").alias("index", "score"))
        .groupBy(*group_keys, "score")
        .agg(
            count_if(col("index") < _SKETCH_POINTS).alias("pos"),
            count_if(col("index") >= _SKETCH_POINTS).alias("neg"),
        )
        .withColumn(
            "tp",
            F.sum("pos").over(Window.partitionBy(*group_keys).orderBy(desc("score"))),
        )
    )
    return threshold_counts.groupBy(*group_keys).agg(
        _area_under_roc().alias("approx_auc")
    )


def decile_lift(threshold_counts: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute lift and cumulative gain per score decile from the output of ``counts_by_threshold``.

    Decile 1 has the highest risk, and tied scores share a decile.
    """
    group_size = col("total_pos") + col("total_neg")
    decile = (call_function("div", _n_higher() * 10, group_size) + 1).cast("int")
    deciles = threshold_counts.groupBy(
        *by, "total_pos", "total_neg", decile.alias("decile")
    ).agg(
        _n_rows().alias("n_rows"),
        F.sum("pos").alias("n_churned"),
        F.max("tp").alias("captured"),
    )
    return deciles.select(
        *by,
        "decile",
        "n_rows",
        "n_churned",
        ratio(col("n_churned") / col("n_rows"), col("total_pos") / group_size).alias(
            "lift"
        ),
        ratio("captured", "total_pos").alias("captured_share"),
    )
