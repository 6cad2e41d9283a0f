"""Tests for encoding, training, tuning and interpretation, using synthetic subscribers with a known churn signal."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    CountVectorizer,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    lit,
    spark_partition_id,
    udf,
    when,
)

from holdfast.modeling.drift import population_stability
from holdfast.modeling.encoding import (
    CATEGORICAL_INPUTS,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    Encoding,
    build_feature_arrays,
    build_slot_table,
)
from holdfast.modeling.interpretation import fit_odds_ratios, input_importances
from holdfast.modeling.scoring import (
    load_model,
    predict,
    save_model,
    score,
    score_with_each,
)
from holdfast.modeling.training import TrainingSet, compact_forest, logistic_baseline
from holdfast.modeling.tuning import tune_forest
from holdfast.operators.features import gold_features
from holdfast.operators.splits import assign_folds, split_by_subscriber
from holdfast.plans import experiments, publishing
from holdfast.schemas import SILVER, UNLABELLED
from holdfast.sources.scratch import materialize
from tests.comparing import assert_same_rows, sorted_rows
from tests.rows import (
    NAN,
    collect_column,
    collect_by_key,
    make_synthetic_subscribers,
    silver_row,
    table,
)


def _auc(scores, score_column: str = "p_churn") -> float:
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_column, labelCol="churn", numBins=0
    ).evaluate(scores)


@pytest.fixture(scope="module")
def features(spark):
    return materialize(
        gold_features(table(spark, make_synthetic_subscribers(7_000), SILVER))
    )


@pytest.fixture(scope="module")
def forest(features):
    return TrainingSet.of(features).fit(compact_forest())


def test_feature_vectors_match_spark_ml_one_hot_pipeline(spark, features):
    new_subscribers = [
        silver_row(),
        silver_row(contract="Three year"),
        silver_row(partner=None, tenure=70.0),
    ]
    new_subscribers = gold_features(table(spark, new_subscribers, SILVER))
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL_INPUTS]
        for suffix in ("index", "block")
    )
    reference_pipeline = Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(CATEGORICAL_INPUTS),
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*one_hot_cols, *NUMERIC_INPUTS], outputCol="features"
            ),
        ]
    )
    expected = (
        reference_pipeline.fit(features)
        .transform(new_subscribers)
        .select(vector_to_array("features"))
    )
    slots = build_slot_table(features)
    assert_same_rows(build_feature_arrays(new_subscribers, slots, keep=[]), expected)

    encoding = Encoding.learn(features)
    slot_indices = [encoding.slots.index(slot[1:]) for slot in sorted_rows(slots)]
    vectors = collect_column(encoding.apply(new_subscribers), "features")
    assert_same_rows(
        [(vector.toArray()[slot_indices].tolist(),) for vector in vectors], expected
    )


def test_slot_order_of_tied_categories_is_independent_of_partitioning(features):
    tied = features.withColumn("payment_method", explode(lit(list("abcdefgh"))))
    assert (
        Encoding.learn(tied.repartition(2)).slots
        == Encoding.learn(tied.repartition(7)).slots
    )


def test_vocabulary_is_fitted_on_distinct_category_combinations(spark, monkeypatch):
    fit, row_counts = CountVectorizer.fit, []
    monkeypatch.setattr(
        CountVectorizer,
        "fit",
        lambda self, df: row_counts.append(df.count()) or fit(self, df),
    )
    train_df = gold_features(
        table(
            spark,
            [silver_row()] * 50 + [silver_row(contract="Rare", partner=None)],
            SILVER,
        )
    )
    slots = Encoding.learn(train_df).slots
    assert (row_counts, len(slots), slots[:2]) == (
        [2],
        15,
        [("contract", "One year"), ("contract", "Rare")],
    )


def test_high_cardinality_column_is_fully_encoded_and_model_trains(spark, features):
    n_values = 105_000
    high_cardinality_df = features.withColumn(
        "copy", explode(lit(list(range(15))))
    ).withColumn("payment_method", concat_ws("/", "base_id", "copy"))
    slots = materialize(build_slot_table(high_cardinality_df))
    assert slots.filter("column_name = 'payment_method'").count() == n_values
    arrays = collect_column(
        build_feature_arrays(high_cardinality_df.limit(2), slots, keep=[]), "features"
    )
    assert [(len(array), sum(array[:-5])) for array in arrays] == [
        (slots.count(), 9)
    ] * 2

    model = TrainingSet.of(high_cardinality_df, for_forests=False).fit(
        logistic_baseline(max_iterations=5)
    )
    assert model.stages[-1].numFeatures == slots.count()
    assert _auc(score(model, features)) > 0.8


def test_train_and_evaluate_reads_input_once(spark, lake, features):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    experiments.train_and_evaluate(
        lake,
        features.mapInArrow(count_rows, features.schema),
        {"model": logistic_baseline(2)},
    )
    assert n_read.value == 7_000


def test_train_and_evaluate_clusters_scored_rows_by_category_within_partitions(
    lake, features
):
    scores = experiments.train_and_evaluate(
        lake, features, {"model": compact_forest(2)}, score_both_sides=True
    ).scores
    categories = {
        row[0]: row[1:]
        for row in features.select("customer_id", *CATEGORICAL_INPUTS).collect()
    }
    row_keys = [
        (part, categories[key])
        for part, key in scores.select(spark_partition_id(), "customer_id").collect()
    ]
    assert len(row_keys) == 7_000 and len(list(groupby(row_keys))) == len(set(row_keys))


def test_measure_leakage_scores_each_holdout_row_once(
    spark, lake, features, monkeypatch
):
    n_scored = spark.sparkContext.accumulator(0)

    @udf("double")
    def count_calls(p_churn):
        n_scored.add(1)
        return p_churn

    def score_and_count(models, df):
        return score_with_each(models, df).withColumn("p_churn", count_calls("p_churn"))

    monkeypatch.setattr(experiments, "score_with_each", score_and_count)
    metrics = experiments.measure_leakage(lake, features.filter("base_id < '03'"))
    assert n_scored.value == sum(collect_column(metrics, "n_test_rows")) > 0


def test_scoring_neither_shuffles_nor_sorts(features, forest, capsys):
    score_with_each({"one": forest, "other": forest}, features).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Sort" not in plan


def test_drift_is_detected_only_in_shifted_features(features):
    changes = {
        "monthly_charges": col("monthly_charges") * 1.5,
        "payment_method": lit("Mobile wallet"),
    }
    drift = population_stability(
        features.filter("base_id < '4'"),
        features.filter("base_id >= '4'").withColumns(changes),
    )
    status_by_column = dict(drift.select("column_name", "verdict").collect())
    assert status_by_column == dict.fromkeys(MODEL_INPUTS, "stable") | dict.fromkeys(
        changes, "shifted"
    )


def test_training_rejects_empty_input(features):
    with pytest.raises(ValueError, match="no usable rows"):
        TrainingSet.of(features.limit(0))


def test_forest_importances_rank_signal_features_highest(spark, features, forest):
    ranking = input_importances(spark, forest).orderBy("rank_no").collect()
    assert {row.feature for row in ranking[:3]} == {
        "contract",
        "tenure",
        "tenure_bucket",
    }
    assert (len(ranking), sum(row.importance for row in ranking)) == (
        14,
        pytest.approx(1),
    )


def test_forest_training_is_independent_of_row_order(features, forest):
    reordered_model = TrainingSet.of(
        features.orderBy("monthly_charges").repartition(5)
    ).fit(compact_forest())
    assert_same_rows(score(reordered_model, features), score(forest, features))


@pytest.mark.parametrize("classifier", [logistic_baseline, compact_forest])
@pytest.mark.parametrize("churn", [0, 1])
def test_model_trained_on_single_class_always_predicts_that_class(
    features, classifier, churn
):
    model = TrainingSet.of(features.filter(col("churn") == churn)).fit(classifier())
    assert set(collect_column(score(model, features), "p_churn")) == {churn}


def test_predict_scores_unknown_categories_but_not_missing_numeric_values(
    spark, forest
):
    cases = {
        "unseen": {"contract": "Three year"},
        "null": {"contract": None},
        "empty": {"contract": ""},
    }
    cases |= {"no tenure": {"tenure": NAN}, "no total": {"total_charges": None}}
    df = table(
        spark,
        [
            silver_row(customer_id=name, **overrides)
            for name, overrides in cases.items()
        ],
        UNLABELLED,
    )
    predictions = {
        name: row[1:]
        for name, row in collect_by_key(predict(forest, df), "customer_id").items()
    }
    assert predictions["unseen"] == predictions["null"] == predictions["empty"]
    assert predictions["unseen"][0] and 0 < predictions["unseen"][1] < 1
    assert predictions["no tenure"] == predictions["no total"] == (False, None, None)


def test_model_save_load_round_trip_preserves_scores(lake, features, forest):
    save_model(lake["model"], forest)
    assert sorted_rows(score(load_model(lake["model"]), features)) == sorted_rows(
        score(forest, features)
    )


@pytest.mark.parametrize("classifier", [logistic_baseline, compact_forest])
def test_holdout_rows_do_not_leak_into_model_or_encoding(lake, features, classifier):
    def train_and_score(df):
        result = experiments.train_and_evaluate(lake, df, {"model": classifier()})
        return (
            collect_column(score(result.models["model"], features), "p_churn"),
            result.quality.first().auc_roc,
        )

    is_holdout = col("side") == "test"
    perturbed = split_by_subscriber(features).withColumns(
        {
            "churn": when(is_holdout, 1 - col("churn")).otherwise(col("churn")),
            "partner": when(is_holdout, "Sometimes").otherwise(col("partner")),
        }
    )
    baseline_scores, baseline_auc = train_and_score(features)
    downsampled = perturbed.filter(~is_holdout | (col("base_id") < "3"))
    perturbed_scores, perturbed_auc = train_and_score(downsampled.drop("side"))
    assert perturbed_scores == pytest.approx(baseline_scores)
    assert baseline_auc > 0.8 and perturbed_auc < 0.2


def test_cross_validation_uses_out_of_fold_scores(features):
    tuning = tune_forest(features, depths=(0, 4))
    scores = collect_by_key(tuning.scores, "max_depth")
    folds = assign_folds(features, 2)
    expected_auc = _auc(
        score(
            TrainingSet.of(folds.filter("fold = 2")).fit(compact_forest(4)),
            folds.filter("fold = 1"),
        )
    )
    assert scores[0] == (0, 0.5, 0.5, 0.5, False)
    assert scores[4].auc_fold_1 == pytest.approx(expected_auc)
    assert scores[4].mean_auc == pytest.approx(
        (expected_auc + scores[4].auc_fold_2) / 2
    )
    assert tuning.best_depth == tuning.model.stages[-1].getMaxDepth() == 4


def test_release_predictions_and_reports_match_published_model(spark, lake):
    features = lake["features"].replace(
        gold_features(
            table(spark, make_synthetic_subscribers(800, n_replicas=2), SILVER)
        )
    )
    release = publishing.release_model(lake)
    test_df = split_by_subscriber(features).filter(
        "side = 'test' AND customer_id LIKE '%-r0'"
    )
    scores = score(load_model(lake["model"]), test_df)
    expected = scores.select(
        "base_id", "churn", F.round("p_churn", 4), (col("p_churn") >= 0.3).cast("int")
    )
    assert_same_rows(lake["predictions"].read(), expected)
    assert release.quality.first().auc_roc == pytest.approx(_auc(scores))
    report_names = [
        "confusion",
        "importances",
        "missed_churners",
        "quality",
        "thresholds",
    ]
    assert lake.report_names() == [
        "cross_validation",
        *(f"release_{name}" for name in report_names),
        "split_summary",
    ]


def test_release_reports_match_saved_model_when_deeper_forest_is_selected(
    spark, lake, features
):
    # The label alternates across more monthly_charges buckets than a shallow tree can fit.
    relabelled = lake["features"].replace(
        features.withColumn("churn", (col("monthly_charges") / 4).cast("int") % 2)
    )
    publishing.release_model(lake)
    model = load_model(lake["model"])
    assert model.stages[-1].getMaxDepth() == 8
    assert_same_rows(
        lake.report("release_importances").read(), input_importances(spark, model)
    )

    churners = score(
        model, split_by_subscriber(relabelled).filter("side = 'test' AND churn = 1")
    ).collect()
    assert lake.report("release_confusion").read().first().tp == sum(
        row.p_churn > 0.5 for row in churners
    )
    tp = dict(
        lake.report("release_thresholds").read().select("threshold", "tp").collect()
    )
    assert tp == {
        cutoff: sum(row.p_churn >= cutoff for row in churners)
        for cutoff in (0.5, 0.4, 0.35, 0.3, 0.25, 0.2)
    }
    profile = (
        lake.report("release_missed_churners").read().filter("column_name = 'contract'")
    )
    assert [sum(collect_column(profile, name)) for name in ("n_found", "n_missed")] == [
        tp[0.3],
        len(churners) - tp[0.3],
    ]


def test_model_comparison_roc_curves_match_reported_auc(lake, features):
    metrics_by_model = collect_by_key(
        experiments.compare(lake, features.filter("base_id < '1'")), "model_name"
    )
    curves = lake.report("trial_curves").read().orderBy(desc("threshold")).collect()
    assert set(metrics_by_model) == {"logistic", "random_forest"}
    for name, metrics in metrics_by_model.items():
        tpr, fpr = zip(
            (0, 0),
            *[(point.tpr, point.fpr) for point in curves if point.model_name == name],
        )
        assert np.trapezoid(tpr, fpr) == pytest.approx(metrics.auc_roc)


def test_missed_churners_report_matches_confusion_counts(lake, features):
    metrics = collect_by_key(experiments.analyse_errors(lake, features), "threshold")[
        0.3
    ]
    totals = (
        lake.report("missed_churners")
        .read()
        .groupBy("column_name")
        .sum("n_missed", "n_found")
    )
    profiled_cols = ("contract", "internet_service", "tech_support")
    assert_same_rows(totals, [(name, metrics.fn, metrics.tp) for name in profiled_cols])


def test_encode_subscribers_returns_vectors_and_publishes_slot_mapping(spark, lake):
    history = table(
        spark, [silver_row(partner="No"), silver_row(), silver_row()], SILVER
    )
    encoded = publishing.encode_subscribers(
        lake, history, table(spark, [silver_row(partner="No")], UNLABELLED)
    )
    assert_same_rows(
        encoded, [("1234-ABCDE", [0.0, *[1.0] * 9, 10.0, 50.0, 40.0, 0.0, 0.0])]
    )
    slots = sorted_rows(lake.report("feature_slots").read())
    assert slots[:3] == [
        (0, "partner", "Yes"),
        (1, "partner", "No"),
        (2, "dependents", "No"),
    ]
    assert (
        slots[9:11] == [(9, "tenure_bucket", "0-1y"), (10, "tenure", None)]
        and len(slots) == 15
    )


def test_odds_ratios_match_newton_raphson_reference(spark):
    rows = make_synthetic_subscribers(1_500)
    risk_factors = {"contract": "Month-to-month", "internet_service": "Fiber optic"}
    risk_factors |= {"payment_method": "Electronic check", "tech_support": "No"}
    indicators = [
        [row[name] == value for name, value in risk_factors.items()] for row in rows
    ]
    x = np.hstack(
        [[[1, row["tenure"], row["monthly_charges"]] for row in rows], indicators]
    )
    y = np.array([row["churn"] for row in rows])
    weights = np.zeros(7)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (y - p))

    invalid_rows = [
        silver_row(tenure=NAN),
        silver_row(monthly_charges=None),
        silver_row(churn=2),
    ]
    odds = fit_odds_ratios(table(spark, [*rows, *invalid_rows], SILVER))
    assert odds.converged
    assert set(collect_column(odds.ratios, "n_subscribers")) == {1_500}
    assert collect_column(odds.ratios, "odds_ratio") == pytest.approx(
        np.exp(weights), rel=1e-8
    )


def test_constant_feature_has_null_odds_ratio(spark):
    rows = [row | {"tech_support": "No"} for row in make_synthetic_subscribers(300)]
    ratios = dict(
        fit_odds_ratios(table(spark, rows, SILVER))
        .ratios.select("term", "odds_ratio")
        .collect()
    )
    assert [term for term, value in ratios.items() if value is None] == ["no_support"]


def test_perfect_separation_is_reported_as_not_converged(spark):
    rows = [
        row | {"churn": int(row["contract"] == "Month-to-month")}
        for row in make_synthetic_subscribers(200)
    ]
    assert not fit_odds_ratios(table(spark, rows, SILVER)).converged
