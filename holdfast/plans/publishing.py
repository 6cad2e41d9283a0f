"""Jobs that publish the churn model and its predictions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.concurrency import map_concurrently, run_concurrently
from holdfast.functions.outcomes import has_score
from holdfast.modeling.encoding import build_feature_arrays, build_slot_table
from holdfast.modeling.interpretation import input_importances
from holdfast.modeling.scoring import load_model, predict, save_model, score
from holdfast.modeling.training import (
    TrainingSet,
    compact_forest,
    get_valid_subscribers,
)
from holdfast.operators.campaigns import predictions
from holdfast.operators.decision_quality import (
    confusion,
    profile_false_negatives,
    sweep_thresholds,
)
from holdfast.operators.features import gold_features
from holdfast.operators.ranking_quality import summarise_metrics, counts_by_threshold
from holdfast.plans.experiments import tune
from holdfast.plans.splitting import build_validated_split
from holdfast.schemas import existing_columns
from holdfast.sources.scratch import materialize
from holdfast.sources.zones import Lake


@dataclass(frozen=True)
class ModelRelease:
    """Evaluation reports and test set predictions for a newly published model."""

    split_summary: DataFrame
    cross_validation: DataFrame
    quality: DataFrame
    predictions: DataFrame


def publish_predictions(lake: Lake, scores: DataFrame) -> DataFrame:
    """Overwrite the analyst-facing prediction table, excluding rows without a valid score."""
    passthrough_columns = existing_columns(scores, ["model_name", "base_id", "churn"])
    return lake["predictions"].replace(
        predictions(scores.filter(has_score()), passthrough_columns)
    )


def release_model(lake: Lake) -> ModelRelease:
    """Tune the random forest on Gold features, evaluate it on the test set, and publish it with its predictions.

    The ``release_*`` reports describe the published model: its metrics, confusion matrix, feature importances,
    threshold sweep and false negatives.
    """
    split = build_validated_split(lake, get_valid_subscribers(lake["features"].read()))
    tuning_result = tune(lake, split)
    scores = materialize(score(tuning_result.model, split.test))
    report_builders = {
        "quality": lambda: summarise_metrics(counts_by_threshold(scores, by=()), by=()),
        "confusion": lambda: confusion(scores, by=()),
        "importances": lambda: input_importances(lake.spark, tuning_result.model),
        "thresholds": lambda: sweep_thresholds(scores, by=()),
        "missed_churners": lambda: profile_false_negatives(scores, by=()),
    }
    reports, _ = run_concurrently(
        lake.spark,
        lambda: map_concurrently(
            lake.spark,
            lambda name: lake.report(f"release_{name}").replace(
                report_builders[name]()
            ),
            report_builders,
        ),
        lambda: save_model(lake["model"], tuning_result.model),
    )
    return ModelRelease(
        split.summary,
        tuning_result.scores,
        reports["quality"],
        publish_predictions(lake, scores),
    )


def retrain_model(lake: Lake, features: DataFrame) -> None:
    """Fit the compact random forest on all valid subscribers and publish it. Use when no holdout set is needed."""
    save_model(
        lake["model"],
        TrainingSet.of(get_valid_subscribers(features)).fit(compact_forest()),
    )


def score_subscribers(lake: Lake, subscribers: DataFrame) -> DataFrame:
    """Score subscribers with the published model and overwrite the current predictions."""
    return lake["current_predictions"].replace(
        predict(load_model(lake["model"]), subscribers)
    )


def encode_subscribers(
    lake: Lake, history: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Encode subscribers as feature arrays for use outside Spark ML, and write the slot mapping to a report."""
    slots = lake.report("feature_slots").replace(
        build_slot_table(gold_features(history))
    )
    return build_feature_arrays(gold_features(subscribers), slots, keep=["customer_id"])
