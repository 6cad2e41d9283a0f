"""Model experiments. These write reports but do not publish models or predictions."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, when

from holdfast.concurrency import ensure_min_partitions, map_concurrently
from holdfast.modeling.encoding import sort_partitions_by_category
from holdfast.modeling.interpretation import fit_odds_ratios, input_importances
from holdfast.modeling.scoring import score, score_with_each
from holdfast.modeling.training import (
    TrainingSet,
    compact_forest,
    logistic_baseline,
    random_forest,
    filter_valid_rows,
    get_valid_subscribers,
)
from holdfast.modeling.tuning import TuningResult, tune_forest
from holdfast.operators import splits
from holdfast.operators.decision_quality import (
    profile_false_negatives,
    sweep_thresholds,
)
from holdfast.operators.joins import global_aggregate
from holdfast.operators.ordering import top_n_per_group
from holdfast.operators.ranking_quality import (
    curve_points,
    summarise_metrics,
    compute_auc_roc,
    counts_by_threshold,
)
from holdfast.operators.replicas import deduplicate_subscribers
from holdfast.operators.reshape import union_by_name
from holdfast.plans.splitting import Split, build_validated_split
from holdfast.sources.scratch import materialize
from holdfast.sources.zones import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trial:
    """Models fitted on one split, their scores, and the test set's ``counts_by_threshold`` and metrics."""

    split: Split
    models: Mapping[str, PipelineModel]
    scores: DataFrame
    steps: DataFrame
    quality: DataFrame


def train_and_evaluate(
    lake: Lake,
    features: DataFrame,
    classifiers: Mapping[str, Estimator],
    *,
    score_both_sides: bool = False,
) -> Trial:
    """Fit classifiers on a shared split and encoding, including replicas, and report their test metrics."""
    all_linear = all(
        isinstance(classifier, LogisticRegression)
        for classifier in classifiers.values()
    )
    valid_df = filter_valid_rows(features)
    split = build_validated_split(
        lake, materialize(valid_df if all_linear else ensure_min_partitions(valid_df))
    )
    training_set = TrainingSet.of(split.train, for_forests=not all_linear)
    models = map_concurrently(
        lake.spark, lambda name: training_set.fit(classifiers[name]), classifiers
    )
    scoring_df = split.rows if score_both_sides else split.test
    scoring_df = scoring_df if all_linear else sort_partitions_by_category(scoring_df)
    scores = materialize(
        score_with_each(
            models, scoring_df, keep=["base_id", "customer_id", "churn", "side"]
        )
    )
    counts = counts_by_threshold(splits.get_test_rows(scores))
    return Trial(
        split,
        models,
        scores,
        counts,
        lake.report("trial_quality").replace(summarise_metrics(counts)),
    )


def compare(lake: Lake, features: DataFrame) -> DataFrame:
    """Compare the random forest with the logistic baseline, write their curves, and flag the best by AUC-ROC."""
    trial = train_and_evaluate(
        lake,
        features,
        {"logistic": logistic_baseline(), "random_forest": random_forest()},
    )
    lake.report("trial_curves").replace(curve_points(trial.steps))
    ranked = top_n_per_group(
        trial.quality, [], [desc_nulls_last("auc_roc"), "model_name"], len(trial.models)
    )
    return ranked.select(
        "model_name",
        trial.split.size("n_rows").alias("n_usable_rows"),
        col("n_rows").alias("n_test_rows"),
        col("churn_rate").alias("test_churn_rate"),
        "auc_roc",
        "auc_pr",
        "f1_weighted",
        (col("rank_no") == 1).alias("is_best"),
    )


def tune(lake: Lake, split: Split) -> TuningResult:
    """Tune the random forest on the training set and report the score for each depth."""
    result = tune_forest(split.train)
    scores = result.scores.select(
        "max_depth",
        split.size("n_subscribers").alias("n_subscribers"),
        split.size("n_subscribers", splits.TRAIN).alias("n_train_subscribers"),
        *result.scores.columns[1:],
    )
    log.info("cross-validation chose depth %d", result.best_depth)
    return TuningResult(
        lake.report("cross_validation").replace(scores), result.best_depth, result.model
    )


def choose_depth(lake: Lake, features: DataFrame) -> DataFrame:
    """Return the cross-validated AUC-ROC for each forest depth on the training subscribers."""
    return tune(
        lake, build_validated_split(lake, get_valid_subscribers(features))
    ).scores


def rank_inputs(lake: Lake, features: DataFrame) -> DataFrame:
    """Fit the compact forest and report its feature importances."""
    training_set = TrainingSet.of(
        build_validated_split(lake, get_valid_subscribers(features)).train
    )
    importances = input_importances(lake.spark, training_set.fit(compact_forest()))
    return lake.report("input_importances").replace(importances)


def analyse_errors(lake: Lake, features: DataFrame) -> DataFrame:
    """Return the compact forest's test errors at each candidate threshold, and write a false negative report."""
    split = build_validated_split(lake, get_valid_subscribers(features))
    scores = materialize(
        score(TrainingSet.of(split.train).fit(compact_forest()), split.test)
    )
    lake.report("missed_churners").replace(profile_false_negatives(scores, by=()))
    return sweep_thresholds(scores, by=())


def measure_leakage(lake: Lake, features: DataFrame) -> DataFrame:
    """Compare the forest's test AUC-ROC on a row-level split, which leaks replicas, and a subscriber-level split."""
    valid_df = materialize(ensure_min_partitions(filter_valid_rows(features)))
    split_dfs = {
        "by_row": splits.split_by_row(valid_df),
        "by_subscriber": splits.split_by_subscriber(valid_df),
    }

    def evaluate_split(kind: str) -> DataFrame:
        model = TrainingSet.of(splits.get_train_rows(split_dfs[kind])).fit(
            random_forest()
        )
        # Materialize the scores, otherwise Spark reruns inference for each filter on them.
        auc = compute_auc_roc(
            materialize(
                score_with_each({kind: model}, splits.get_test_rows(split_dfs[kind]))
            )
        )
        counts = splits.split_summary(split_dfs[kind]).agg(
            F.sum("n_rows").alias("n_usable_rows"),
            F.sum(when(col("side") == splits.TEST, col("n_rows")).otherwise(0)).alias(
                "n_test_rows"
            ),
            F.max("n_shared_subscribers").alias("n_shared_subscribers"),
        )
        return counts.withColumn("auc_roc", global_aggregate(auc, F.max("auc_roc")))

    results = union_by_name(
        map_concurrently(lake.spark, evaluate_split, split_dfs), "split_kind"
    )
    return lake.report("split_leakage").replace(results)


def estimate_odds_ratios(lake: Lake, silver: DataFrame) -> DataFrame:
    """Estimate the main risk factors' odds ratios on deduplicated subscribers. The report adds fit diagnostics."""
    odds = fit_odds_ratios(deduplicate_subscribers(silver))
    level, status = (
        (logging.INFO, "converged")
        if odds.converged
        else (logging.WARNING, "did not converge")
    )
    log.log(level, "the odds model %s after %d iterations", status, odds.n_iterations)
    diagnostics = {
        "n_iterations": lit(odds.n_iterations),
        "converged": lit(odds.converged),
    }
    return (
        lake.report("odds_ratios")
        .replace(odds.ratios.withColumns(diagnostics))
        .drop(*diagnostics)
    )
