"""Queries that train, compare, interpret and apply the churn models."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.outcomes import is_predicted_churn
from holdfast.modeling.training import logistic_baseline, random_forest
from holdfast.operators.features import gold_features
from holdfast.plans import experiments, medallion, publishing
from holdfast.sources.tables import read_table, table_path
from holdfast.sources.zones import scratch_lake


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_features(read_table(spark, data_dir, "silver_subscribers"))


def _score_both_sides(
    spark: SparkSession, data_dir: str, model_name: str, classifier: Estimator
) -> DataFrame:
    df = _load_features(spark, data_dir)
    result = experiments.train_and_evaluate(
        scratch_lake(spark), df, {model_name: classifier}, score_both_sides=True
    )
    return result.scores.drop("model_name").withColumn(
        "prediction", is_predicted_churn().cast("int")
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic regression baseline on a leakage-free split and score the train and test sets."""
    return _score_both_sides(spark, data_dir, "logistic", logistic_baseline())


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest on a leakage-free split, including replicas, and score the train and test sets."""
    return _score_both_sides(spark, data_dir, "random_forest", random_forest())


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline and the random forest on the same holdout set and identify the better model."""
    return experiments.compare(scratch_lake(spark), _load_features(spark, data_dir))


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's depth by cross-validation on the training set."""
    return experiments.choose_depth(
        scratch_lake(spark), _load_features(spark, data_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in the random forest."""
    return experiments.rank_inputs(scratch_lake(spark), _load_features(spark, data_dir))


def tuned_model_error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tuned random forest's false negatives and false positives by decision threshold."""
    return experiments.analyse_errors(
        scratch_lake(spark), _load_features(spark, data_dir)
    )


def split_leakage_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a row-level split inflates random forest metrics relative to a subscriber-level split."""
    return experiments.measure_leakage(
        scratch_lake(spark), _load_features(spark, data_dir)
    )


def churn_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the churn odds ratio of each main risk factor, controlling for the others."""
    return experiments.estimate_odds_ratios(
        scratch_lake(spark), read_table(spark, data_dir, "silver_subscribers")
    )


def train_and_publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold features, tune and save the random forest, and publish its test predictions."""
    lake = scratch_lake(spark, silver=table_path(data_dir, "silver_subscribers"))
    medallion.build_features(lake)
    return publishing.release_model(lake).predictions


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a random forest, then score the unlabelled subscribers."""
    lake = scratch_lake(spark)
    publishing.retrain_model(lake, _load_features(spark, data_dir))
    return publishing.score_subscribers(
        lake, read_table(spark, data_dir, "current_subscribers")
    )
