"""Evaluation metrics for previously trained models, computed from their holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import decision_quality, ranking_quality
from holdfast.queries import sql_fragments as sql
from holdfast.sources.tables import read_table

_VALID_SCORES_CTE = """
WITH judged AS (SELECT * FROM holdout_scores WHERE churn IN (0, 1) AND p_churn BETWEEN 0 AND 1)
"""
_PRECISION = f"coalesce({sql.safe_divide('tp', 'tp + fp')}, 0) AS precision_pos"
_RECALL = f"coalesce({sql.safe_divide('tp', 'tp + fn')}, 0) AS recall_pos"
_F1 = f"coalesce({sql.safe_divide('2 * tp', '2 * tp + fp + fn')}, 0) AS f1_pos"
LEAVER_MEASURES_SQL = f"{_PRECISION}, {_RECALL}, {_F1}"


def confusion_counts_sql(prediction_expr: str) -> str:
    """Build SQL aggregates for the TP, FP, FN and TN counts of a boolean prediction expression."""
    return f"""count(*) FILTER ({prediction_expr} AND churn = 1) AS tp, count(*) FILTER ({prediction_expr} AND churn = 0) AS fp,
        count(*) FILTER (NOT ({prediction_expr}) AND churn = 1) AS fn,
        count(*) FILTER (NOT ({prediction_expr}) AND churn = 0) AS tn"""


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC-ROC per model, giving tied scores half credit."""
    return ranking_quality.compute_auc_roc(_scores(spark, data_dir))


AUC_ROC_SQL = f"""{_VALID_SCORES_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY p_churn)
              + (count(*) OVER (PARTITION BY model_name, p_churn) - 1) / 2 AS mid_rank
    FROM judged)
SELECT model_name, {sql.N_CHURNED} AS n_pos, count(*) - n_pos AS n_neg,
       {sql.safe_divide("sum(mid_rank * churn) - n_pos * (n_pos + 1) / 2", "n_pos * n_neg")} AS auc_roc
FROM ranked GROUP BY model_name
"""


def auc_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC-ROC with a 95% confidence interval, counting each subscriber once."""
    return ranking_quality.roc_interval(_scores(spark, data_dir))


AUC_CONFIDENCE_SQL = f"""
WITH judged AS ({sql.VALID_SUBSCRIBER_SCORES}),
placed AS (
    SELECT *, CASE WHEN churn = 1
        THEN {sql.safe_divide("sum(1 - churn) OVER rising - sum(1 - churn) OVER tied / 2", "sum(1 - churn) OVER model")}
        ELSE 1 - {sql.safe_divide("sum(churn) OVER rising - sum(churn) OVER tied / 2", "sum(churn) OVER model")} END AS share
    FROM judged
    WINDOW model AS (PARTITION BY model_name), rising AS (model ORDER BY p_churn),
           tied AS (PARTITION BY model_name, p_churn)),
classes AS (
    SELECT model_name, avg(share) AS area, var_samp(share) / count(*) AS variance
    FROM placed GROUP BY model_name, churn)
SELECT model_name, avg(area) AS auc_roc, CASE WHEN count(variance) = 2 THEN sqrt(sum(variance)) END AS standard_error,
       CASE WHEN standard_error >= 0 THEN greatest(auc_roc - 1.959963984540054 * standard_error, 0) END AS auc_low,
       CASE WHEN standard_error >= 0 THEN least(auc_roc + 1.959963984540054 * standard_error, 1) END AS auc_high
FROM classes GROUP BY model_name
"""


def auc_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each model's AUC-ROC differs significantly from the best other model's on the same subscribers."""
    return ranking_quality.compare_auc_roc(_scores(spark, data_dir))


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's ROC and precision-recall curves."""
    return ranking_quality.curve_points(
        ranking_quality.counts_by_threshold(_scores(spark, data_dir))
    )


ROC_PR_CURVE_SQL = f"""{_VALID_SCORES_CTE},
points AS (
    SELECT DISTINCT model_name, p_churn AS threshold,
           (sum(churn) OVER falling)::BIGINT AS tp, (sum(1 - churn) OVER falling)::BIGINT AS fp
    FROM judged WINDOW falling AS (PARTITION BY model_name ORDER BY p_churn DESC))
SELECT *, {sql.safe_divide("tp", "max(tp) OVER (PARTITION BY model_name)")} AS tpr,
       {sql.safe_divide("fp", "max(fp) OVER (PARTITION BY model_name)")} AS fpr, tp / (tp + fp) AS precision_pos
FROM points
"""


def auc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC-PR per model, with the base rate as the chance baseline."""
    return ranking_quality.compute_auc_pr(_scores(spark, data_dir))


AUC_PR_SQL = f"""
SELECT model_name, max(tp + fp) AS n_rows, max(tp) / max(tp + fp) AS base_rate, sum(area) AS auc_pr
FROM (
    SELECT *, (tpr - lag(tpr, 1, 0) OVER falling)
              * (precision_pos + lag(precision_pos, 1, precision_pos) OVER falling) / 2 AS area
    FROM ({ROC_PR_CURVE_SQL}) WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC))
GROUP BY model_name
"""


def approx_auc_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate AUC-ROC per model and contract type."""
    return ranking_quality.approximate_auc_roc(
        _scores(spark, data_dir), ["model_name", "contract"]
    )


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's lift and cumulative gain by risk decile, for campaign sizing."""
    return ranking_quality.decile_lift(
        ranking_quality.counts_by_threshold(_scores(spark, data_dir))
    )


RISK_DECILE_LIFT_SQL = f"""{_VALID_SCORES_CTE},
placed AS (
    SELECT *, count(*) OVER model AS n, sum(churn) OVER model AS n_pos,
           (1 + 10 * (rank() OVER (model ORDER BY p_churn DESC) - 1) // n)::INTEGER AS decile
    FROM judged WINDOW model AS (PARTITION BY model_name))
SELECT model_name, decile, count(*) AS n_rows, {sql.N_CHURNED} AS n_churned,
       {sql.safe_divide("avg(churn)", "n_pos / n")} AS lift,
       {sql.safe_divide("sum(sum(churn)) OVER (PARTITION BY model_name ORDER BY decile)", "n_pos")} AS captured_share
FROM placed GROUP BY model_name, decile, n, n_pos
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at the default threshold of 0.5."""
    return decision_quality.confusion(_scores(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""{_VALID_SCORES_CTE}
SELECT model_name, tn, fp, fn, tp, {_PRECISION}, {_RECALL}
FROM (SELECT model_name, {confusion_counts_sql("p_churn > 0.5")} FROM judged GROUP BY model_name)
"""


def f1_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted F1, accuracy and the majority-class baseline accuracy per model."""
    return decision_quality.f1_and_accuracy(_scores(spark, data_dir))


F1_WEIGHTED_SQL = f"""
SELECT model_name, tn + fp + fn + tp AS n_rows, {_F1},
       coalesce({sql.safe_divide("2 * tn", "2 * tn + fp + fn")}, 0) AS f1_neg,
       (f1_pos * (tp + fn) + f1_neg * (tn + fp)) / n_rows AS f1_weighted, (tp + tn) / n_rows AS accuracy,
       greatest(tp + fn, tn + fp) / n_rows AS majority_accuracy
FROM ({CONFUSION_MATRIX_SQL})
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at six decision thresholds."""
    return decision_quality.sweep_thresholds(_scores(spark, data_dir)).drop("tn")


THRESHOLD_SWEEP_SQL = f"""{_VALID_SCORES_CTE}
SELECT model_name, threshold, tp, fp, fn, {LEAVER_MEASURES_SQL}
FROM (SELECT model_name, threshold, {confusion_counts_sql("p_churn >= threshold")}
      FROM (SELECT *, unnest([0.5, 0.4, 0.35, 0.3, 0.25, 0.2]::DOUBLE[]) AS threshold FROM judged)
      GROUP BY model_name, threshold)
"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate threshold with the highest positive-class F1 for each model."""
    return decision_quality.choose_threshold(_scores(spark, data_dir))


BEST_THRESHOLD_SQL = f"""
SELECT model_name, threshold, tp + fp AS n_flagged, precision_pos, recall_pos, f1_pos
FROM ({THRESHOLD_SWEEP_SQL}) QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1_pos DESC, threshold) = 1
"""


def missed_churner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's false negatives with its true positives by subscriber segment."""
    return decision_quality.profile_false_negatives(_scores(spark, data_dir))


MISSED_CHURNER_PROFILE_SQL = f"""{_VALID_SCORES_CTE}
SELECT *, {sql.safe_divide("n_missed", "sum(n_missed) OVER (PARTITION BY model_name, column_name)")} AS missed_share
FROM (
    SELECT model_name, column_name, category,
           count(*) FILTER (p_churn < 0.3) AS n_missed, count(*) FILTER (p_churn >= 0.3) AS n_found
    FROM {sql.categories("judged", ["contract", "internet_service", "tech_support"], "model_name, p_churn, churn")}
    WHERE churn = 1 GROUP BY ALL)
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's calibration by comparing mean score with observed churn rate in ten bins."""
    return decision_quality.calibration(_scores(spark, data_dir))


SCORE_CALIBRATION_SQL = f"""{_VALID_SCORES_CTE}
SELECT model_name, least(floor(p_churn * 10), 9)::INTEGER AS bin_no, count(*) AS n_rows, avg(p_churn) AS mean_score,
       avg(churn) AS churn_rate, avg((p_churn - churn) ** 2) AS brier_score
FROM judged GROUP BY ALL
"""
