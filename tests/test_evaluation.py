"""Tests for model evaluation metrics against hand-computed values and Spark ML's evaluators."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col, explode, lit, rand

from holdfast.operators import campaigns, decision_quality, ranking_quality
from holdfast.queries.evaluation import approx_auc_by_contract
from holdfast.sources.tables import read_table
from tests.comparing import assert_same_rows, sorted_rows
from tests.rows import NAN, collect_column, collect_by_key, table

SCORES_SCHEMA = "base_id string, model_name string, p_churn double, churn int"


def _scores(spark, pos_scores, neg_scores):
    records = [
        ("model", score, churn)
        for churn, scores in ((1, pos_scores), (0, neg_scores))
        for score in scores
    ]
    return table(
        spark, [(str(n), *record) for n, record in enumerate(records)], SCORES_SCHEMA
    )


@pytest.fixture
def classes() -> tuple[list[float], list[float]]:
    """Return overlapping scores for churners and non-churners, with many ties."""
    rng = np.random.default_rng(8)
    return rng.beta(3, 3, 300).round(2).tolist(), rng.beta(2, 5, 900).round(2).tolist()


@pytest.mark.parametrize(
    ("leavers", "stayers", "area"),
    [
        ([0.8, 0.9], [0.1, 0.2], 1.0),
        ([0.1], [0.8, 0.9], 0.0),
        ([0.5, 0.5], [0.5], 0.5),
        ([0.0], [-0.0], 0.5),
        ([0.9, NAN, None, -0.1], [0.1, 1.5], 1.0),
        ([], [0.3], None),
    ],
)
def test_auc_matches_known_values(spark, leavers, stayers, area):
    assert (
        ranking_quality.compute_auc_roc(_scores(spark, leavers, stayers))
        .first()
        .auc_roc
        == area
    )


def test_auc_equals_fraction_of_concordant_pairs(spark, classes):
    differences = np.subtract.outer(*classes)
    expected = (differences > 0).mean() + (differences == 0).mean() / 2
    assert_same_rows(
        ranking_quality.compute_auc_roc(_scores(spark, *classes)),
        [("model", 300, 900, expected)],
    )


def test_metrics_summary_matches_spark_ml(spark, classes):
    scores_df = _scores(spark, *classes).withColumn(
        "prediction", (col("p_churn") > 0.5).cast("double")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="p_churn", labelCol="churn", numBins=0
    )
    auc_roc, auc_pr = (
        evaluator.setMetricName(name).evaluate(scores_df)
        for name in ("areaUnderROC", "areaUnderPR")
    )
    f1 = MulticlassClassificationEvaluator(labelCol="churn").evaluate(scores_df)
    summary_df = ranking_quality.summarise_metrics(
        ranking_quality.counts_by_threshold(scores_df)
    )
    assert_same_rows(summary_df, [("model", 1_200, 0.25, auc_roc, auc_pr, f1)])


@pytest.mark.parametrize("tables", ["supplied_tables", "odd_tables", "empty_tables"])
def test_approximate_auc_is_close_to_exact_auc_per_group(spark, request, tables):
    data_dir = str(request.getfixturevalue(tables))
    exact_df = ranking_quality.compute_auc_roc(
        read_table(spark, data_dir, "holdout_scores"), ["model_name", "contract"]
    )
    for actual, expected in zip(
        sorted_rows(approx_auc_by_contract(spark, data_dir)),
        sorted_rows(exact_df),
        strict=True,
    ):
        assert actual == pytest.approx(expected, abs=0.002)


def test_approximate_auc_distinguishes_nearly_equal_scores(spark):
    churn = (col("id") % 4 == 0).cast("int")
    scores_df = spark.range(200_000).select(
        (0.5 + (rand(1) + churn / 2) * 1e-9).alias("p_churn"), churn.alias("churn")
    )
    exact = ranking_quality.compute_auc_roc(scores_df, by=()).first().auc_roc
    assert ranking_quality.approximate_auc_roc(
        scores_df, by=()
    ).first().approx_auc == pytest.approx(exact, abs=0.002)


def test_confusion_matrix_matches_known_values(spark):
    scores_df = _scores(spark, [0.9] * 141 + [0.1] * 228, [0.9] * 58 + [0.1] * 918)
    matrix = decision_quality.confusion(scores_df).first()
    assert matrix[1:] == pytest.approx((918, 58, 228, 141, 0.709, 0.382), abs=5e-4)
    metrics = decision_quality.f1_and_accuracy(scores_df).first()
    assert (metrics.f1_pos, metrics.f1_weighted) == pytest.approx(
        (0.496, 0.764), abs=5e-4
    )


def test_default_cutoff_is_exclusive_and_sweep_threshold_is_inclusive(spark):
    scores_df = _scores(spark, [0.5], [])
    assert decision_quality.confusion(scores_df).first().tp == 0
    assert (
        decision_quality.sweep_thresholds(scores_df, thresholds=[0.5]).first().tp == 1
    )


def test_choose_threshold_picks_lowest_on_tie(spark):
    best_df = decision_quality.choose_threshold(_scores(spark, [0.9, 0.45], [0.27]))
    assert_same_rows(best_df, [("model", 0.3, 2, 1.0, 1.0, 1.0)])


def test_tied_scores_share_a_decile(spark):
    counts_df = ranking_quality.counts_by_threshold(
        _scores(spark, [0.9, 0.1], [0.9] * 2 + [0.1] * 6)
    )
    expected = [("model", 1, 3, 1, 5 / 3, 0.5), ("model", 4, 7, 1, 5 / 7, 1.0)]
    assert_same_rows(ranking_quality.decile_lift(counts_df), expected)


def test_threshold_is_applied_before_rounding(spark):
    predictions_df = campaigns.predictions(
        _scores(spark, [0.29996, 0.3, 0.12345], []), keep=[]
    )
    assert predictions_df.collect() == [(0.3, 0), (0.3, 1), (0.1235, 0)]


def test_call_list_deduplicates_subscribers_keeping_highest_score(spark):
    records = [
        ("A", 0.4),
        ("A", 0.8),
        ("C", 0.7),
        ("B", 0.7),
        ("D", 0.29),
        (None, 0.99),
        ("E", NAN),
    ]
    scores_df = table(spark, records, "base_id string, p_churn double")
    assert_same_rows(
        campaigns.call_list(scores_df, by=()),
        [(1, "A", 0.8), (2, "B", 0.7), (3, "C", 0.7)],
    )
    assert sorted(
        collect_column(campaigns.call_list(scores_df, by=(), size=2), "base_id")
    ) == ["A", "B"]


def test_auc_standard_error_matches_bootstrap(spark, classes):
    rng = np.random.default_rng(9)
    bootstrap_samples = [
        [rng.choice(scores, len(scores)) for scores in classes] for _ in range(400)
    ]
    aucs = [
        (np.sign(np.subtract.outer(*sample)).mean() + 1) / 2
        for sample in bootstrap_samples
    ]
    interval = ranking_quality.roc_interval(_scores(spark, *classes)).first()
    assert interval.standard_error == pytest.approx(np.std(aucs), rel=0.1)
    assert [interval.auc_low, interval.auc_high] == pytest.approx(
        np.quantile(aucs, [0.025, 0.975]), abs=0.005
    )


def test_duplicate_rows_do_not_affect_auc_interval_or_campaign_threshold(
    spark, classes
):
    scores_df = _scores(spark, *classes).withColumn("monthly_charges", lit(70.0))
    duplicated_df = scores_df.withColumn("copy", explode(lit([1, 2, 3, 4])))
    for metric_fn in (
        ranking_quality.roc_interval,
        campaigns.most_profitable_threshold,
    ):
        assert_same_rows(metric_fn(duplicated_df), metric_fn(scores_df))


def test_paired_auc_difference_matches_bootstrap(spark, classes):
    def compute_auc(pos_scores, neg_scores) -> float:
        return (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2

    def compute_auc_diff(indices) -> float:
        return compute_auc(*map(np.take, classes, indices)) - compute_auc(
            *map(np.take, noisy_scores, indices)
        )

    rng = np.random.default_rng(10)
    noisy_scores = [
        np.clip(rng.normal(scores, 0.07), 0, 1).round(2).tolist() for scores in classes
    ]
    bootstrap_diffs = [
        compute_auc_diff(
            [rng.integers(len(scores), size=len(scores)) for scores in classes]
        )
        for _ in range(400)
    ]
    unpaired_rows = [
        ("unshared", "model", 0.9, 1),
        ("0", "leavers only", 0.9, 1),
        (None, "model", 0.1, 1),
    ]
    unpaired_df = table(spark, unpaired_rows, SCORES_SCHEMA)
    scores_df = _scores(spark, *classes).union(
        _scores(spark, *noisy_scores).withColumn("model_name", lit("blurred"))
    )
    comparisons = collect_by_key(
        ranking_quality.compare_auc_roc(scores_df.union(scores_df).union(unpaired_df)),
        "model_name",
    )
    auc_diff = compute_auc(*classes) - compute_auc(*noisy_scores)
    std_error = pytest.approx(np.std(bootstrap_diffs), rel=0.1)
    assert comparisons == {
        "model": ("model", "blurred", 1_200, pytest.approx(auc_diff), std_error, True),
        "blurred": (
            "blurred",
            "model",
            1_200,
            pytest.approx(-auc_diff),
            std_error,
            True,
        ),
    }
    assert ranking_quality.compare_auc_roc(unpaired_df).count() == 0


@pytest.mark.parametrize(
    ("cost", "best"), [(1.0, (0.2, 3, 1.0, 107.0)), (20.0, (0.9, 1, 0.5, 80.0))]
)
def test_higher_offer_cost_targets_fewer_subscribers(spark, cost, best):
    records = [
        ("A", 0.9, 1, 100.0),
        ("B", 0.6, 0, 500.0),
        ("C", 0.2, 1, 10.0),
        ("D", 0.1, 0, NAN),
    ]
    scores_df = table(
        spark,
        records,
        "base_id string, p_churn double, churn int, monthly_charges double",
    )
    offer = campaigns.RetentionOffer(cost, keeps_share=0.5, keeps_months=2)
    assert_same_rows(campaigns.most_profitable_threshold(scores_df, (), offer), [best])
