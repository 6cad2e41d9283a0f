"""Churn model interpretation: random forest feature importances and odds ratios for the main risk factors."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp

from holdfast.functions.numbers import finite_or_null, indicator
from holdfast.functions.outcomes import has_label
from holdfast.modeling.encoding import MODEL_INPUTS, Encoding
from holdfast.operators.churn_rates import risk_factor_conditions
from holdfast.operators.reshape import create_small_table
from holdfast.sources.scratch import materialize

ODDS_NUMERIC_INPUTS = ("tenure", "monthly_charges")
ODDS_RISK_FACTORS = ("monthly_contract", "fiber", "electronic_check", "no_support")


def input_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Rank a forest's inputs by impurity-based feature importance, summed over each input's one-hot slots."""
    importances = dict.fromkeys(MODEL_INPUTS, 0.0)
    for (name, _), importance in zip(
        Encoding.of(model).slots,
        model.stages[-1].featureImportances.toArray(),
        strict=True,
    ):
        importances[name] += float(importance)
    total = sum(importances.values())
    if total and not math.isclose(total, 1.0):
        raise ValueError(f"importances add up to {total}, not 1")
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    records = [
        (name, importances[name], rank) for rank, name in enumerate(ranked, start=1)
    ]
    return create_small_table(
        spark, records, "feature string, importance double, rank_no int"
    )


@dataclass(frozen=True)
class OddsFit:
    """Odds ratios by ``term``, with convergence diagnostics for the fit."""

    ratios: DataFrame
    n_iterations: int
    converged: bool


def fit_odds_ratios(
    subscribers: DataFrame, max_iterations: int = 50, tolerance: float = 1e-8
) -> OddsFit:
    """Estimate each risk factor's effect on the odds of churn, controlling for the others.

    The logistic model is fitted by iteratively reweighted least squares, which converges to the maximum
    likelihood estimate in a few passes. A constant factor has no estimable effect, so its odds ratio is null.
    """
    conditions = risk_factor_conditions()
    terms = {name: finite_or_null(name) for name in ODDS_NUMERIC_INPUTS} | {
        name: indicator(conditions[name]) for name in ODDS_RISK_FACTORS
    }
    labelled = subscribers.filter(has_label()).select(
        "churn", *[term.alias(name) for name, term in terms.items()]
    )
    train_df = materialize(labelled.dropna())
    n_subscribers, label_varies, *term_varies = train_df.agg(
        count("*"), *[F.min(name) < F.max(name) for name in train_df.columns]
    ).collect()[0]
    estimable = [name for name, varies in zip(terms, term_varies) if varies]

    coefficients: dict[str, float] = {}
    n_iterations = 0
    if label_varies and estimable:
        regression = GeneralizedLinearRegression(
            family="binomial", labelCol="churn", maxIter=max_iterations, tol=tolerance
        )
        model = regression.fit(
            VectorAssembler(inputCols=estimable, outputCol="features").transform(
                train_df
            )
        )
        coefficients = {
            "intercept": model.intercept,
            **dict(zip(estimable, model.coefficients.toArray().tolist())),
        }
        n_iterations = model.summary.numIterations

    records = [
        (name, n_subscribers, coefficients.get(name)) for name in ("intercept", *terms)
    ]
    table = create_small_table(
        train_df.sparkSession,
        records,
        "term string, n_subscribers bigint, coefficient double",
    )
    ratios = table.select(
        "term", "n_subscribers", exp("coefficient").alias("odds_ratio")
    )
    return OddsFit(ratios, n_iterations, converged=0 < n_iterations < max_iterations)
