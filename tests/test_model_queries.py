"""Tests for the model queries, which have no SQL equivalent and are checked for consistency and holdout performance."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from holdfast.concurrency import map_concurrently
from holdfast.modeling.encoding import MODEL_INPUTS, NUMERIC_INPUTS
from holdfast.queries import all_queries, models, streams
from holdfast.queries.zones import SILVER_TO_GOLD_SQL
from tests.comparing import assert_same_rows, open_duckdb
from tests.rows import collect_column, collect_by_key

AUC_THRESHOLD = 0.70


def _auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (n_positives + 1) / 2) / (
        len(labels) - n_positives
    )


def _load_valid_rows(data_dir) -> pd.DataFrame:
    with open_duckdb(data_dir) as connection:
        features = connection.sql(SILVER_TO_GOLD_SQL).df()
    return features.query("churn in (0, 1)").dropna(subset=["base_id", *NUMERIC_INPUTS])


def _approx_one_fifth(n: int):
    return pytest.approx(0.2 * n, abs=2 * math.sqrt(n))


@pytest.fixture(scope="module")
def results(spark, supplied_tables) -> dict:
    """Run every model query on the supplied tables and return the results keyed by query function."""
    queries = [
        query for query in all_queries().values() if query.__module__ == models.__name__
    ]
    queries.append(streams.stream_score_subscribers)
    return map_concurrently(
        spark, lambda query: query(spark, str(supplied_tables)), queries
    )


@pytest.fixture(scope="module")
def usable(supplied_tables) -> pd.DataFrame:
    return _load_valid_rows(supplied_tables)


@pytest.mark.parametrize("query", [models.train_logistic, models.train_random_forest])
def test_training_scores_all_valid_rows_and_meets_holdout_auc_threshold(
    results, usable, query
):
    scores = results[query].toPandas()
    compare_cols = ["base_id", "customer_id", "churn"]
    assert_same_rows(scores[compare_cols].to_numpy(), usable[compare_cols].to_numpy())
    assert (
        scores.p_churn.between(0, 1).all()
        and (scores.prediction == (scores.p_churn > 0.5)).all()
    )
    assert scores.groupby("base_id").side.nunique().max() == 1
    test_scores = scores[scores.side == "test"]
    assert test_scores.base_id.nunique() == _approx_one_fifth(usable.base_id.nunique())
    assert _auc(test_scores.p_churn, test_scores.churn) >= AUC_THRESHOLD


def test_both_models_are_compared_on_the_same_rows(results, usable):
    metrics = results[models.compare_models].toPandas()
    assert sorted(metrics.model_name) == ["logistic", "random_forest"]
    assert set(metrics.n_usable_rows) == {len(usable)}
    assert metrics.n_test_rows.nunique() == metrics.test_churn_rate.nunique() == 1
    assert (metrics.auc_roc >= AUC_THRESHOLD).all() and (
        metrics.auc_pr > metrics.test_churn_rate
    ).all()
    assert (metrics.is_best == (metrics.auc_roc == metrics.auc_roc.max())).all()


def test_cross_validation_flags_depth_with_highest_mean_auc(results, usable):
    metrics = results[models.cross_validate_forest].toPandas()
    n_subscribers = usable.base_id.nunique()
    assert (sorted(metrics.max_depth), set(metrics.n_subscribers)) == (
        [5, 8],
        {n_subscribers},
    )
    assert n_subscribers - metrics.n_train_subscribers[0] == _approx_one_fifth(
        n_subscribers
    )
    assert (metrics.mean_auc >= AUC_THRESHOLD).all()
    assert (metrics.is_best == (metrics.mean_auc == metrics.mean_auc.max())).all()


def test_contract_and_tenure_outrank_demographic_features(results):
    ranks = dict(
        results[models.feature_importance].select("feature", "rank_no").collect()
    )
    assert (set(ranks), sorted(ranks.values())) == (
        set(MODEL_INPUTS),
        list(range(1, 15)),
    )
    assert max(ranks["contract"], ranks["tenure"]) < min(
        ranks["partner"], ranks["dependents"], ranks["senior_citizen"]
    )


def test_lower_thresholds_trade_more_false_positives_for_fewer_false_negatives(
    results, usable
):
    error_analysis = results[models.tuned_model_error_analysis]
    metrics = error_analysis.toPandas().set_index("threshold").sort_index()
    assert list(metrics.index) == [0.2, 0.25, 0.3, 0.35, 0.4, 0.5]
    assert metrics.tp.is_monotonic_decreasing and metrics.fp.is_monotonic_decreasing
    assert (
        (metrics.tp + metrics.fn).nunique() == (metrics.fp + metrics.tn).nunique() == 1
    )
    assert metrics.loc[0.3, ["tp", "fp", "fn", "tn"]].sum() == _approx_one_fifth(
        usable.base_id.nunique()
    )
    assert metrics.f1_pos[0.3] >= 0.45


def test_only_row_level_split_leaks_subscribers(results, usable):
    splits = collect_by_key(results[models.split_leakage_effect], "split_kind")
    assert (
        splits["by_row"].n_shared_subscribers
        > splits["by_subscriber"].n_shared_subscribers
        == 0
    )
    assert splits["by_row"].n_test_rows == _approx_one_fifth(len(usable))
    assert all(
        row.n_usable_rows == len(usable) and row.auc_roc >= AUC_THRESHOLD
        for row in splits.values()
    )


def test_published_predictions_meet_holdout_auc_threshold(results, usable):
    predictions = results[models.train_and_publish_model].toPandas()
    assert predictions.base_id.is_unique and len(predictions) == _approx_one_fifth(
        usable.base_id.nunique()
    )
    assert _auc(predictions.churn_proba, predictions.churn) >= AUC_THRESHOLD


def test_batch_and_streaming_scores_match_for_current_subscribers(
    results, supplied_tables
):
    scores = results[models.score_with_saved_model]
    assert_same_rows(results[streams.stream_score_subscribers], scores)
    subscribers = pd.read_parquet(supplied_tables / "current_subscribers.parquet")
    scored = subscribers.merge(
        scores.toPandas(), on="customer_id", validate="one_to_one"
    )
    risk_by_contract = scored.groupby("contract").churn_proba.mean()
    assert (
        len(scored) == len(subscribers)
        and risk_by_contract["Month-to-month"] > risk_by_contract["Two year"]
    )


def test_churn_odds_increase_with_monthly_contract_and_decrease_with_tenure(results):
    odds = collect_by_key(results[models.churn_odds_ratios], "term")
    assert (
        len(odds) == 7
        and odds["tenure"].odds_ratio < 1 < odds["monthly_contract"].odds_ratio
    )


@pytest.mark.parametrize("query", [models.train_logistic, models.train_random_forest])
def test_all_valid_edge_case_rows_are_scored(spark, odd_tables, query):
    scores = collect_column(query(spark, str(odd_tables)), "p_churn")
    assert len(scores) == len(_load_valid_rows(odd_tables)) and all(
        0 <= score <= 1 for score in scores
    )


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_odds_ratios_include_all_terms_for_edge_case_and_empty_input(
    spark, request, tables
):
    assert (
        models.churn_odds_ratios(spark, str(request.getfixturevalue(tables))).count()
        == 7
    )
