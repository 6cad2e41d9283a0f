"""Training data preparation and Spark ML classifier fitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.concurrency import run_concurrently
from holdfast.functions.draws import SEED
from holdfast.functions.outcomes import has_label
from holdfast.modeling.encoding import (
    MODEL_INPUTS,
    Encoding,
    has_all_numeric_inputs,
    sort_partitions_by_category,
)
from holdfast.operators.replicas import deduplicate_subscribers
from holdfast.operators.skew import repartition_deterministically
from holdfast.schemas import require_columns
from holdfast.sources.scratch import materialize


def logistic_baseline(max_iterations: int = 50) -> LogisticRegression:
    """Create an unregularised logistic regression as the baseline for more complex models."""
    return LogisticRegression(maxIter=max_iterations)


def random_forest(
    n_trees: int = 100, max_depth: int = 8, seed: int = SEED
) -> RandomForestClassifier:
    """Create a random forest. The defaults give the large model that is compared with the baseline."""
    return RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed)


def compact_forest(max_depth: int = 5) -> RandomForestClassifier:
    """Create the smaller random forest that is tuned and published. Intended for one row per subscriber."""
    return random_forest(n_trees=50, max_depth=max_depth)


def filter_valid_rows(features: DataFrame) -> DataFrame:
    """Keep the rows valid for training or testing: those with a subscriber id, a label and all numeric inputs."""
    require_columns(features, ["base_id", "churn", *MODEL_INPUTS])
    return features.filter(
        col("base_id").isNotNull() & has_label() & has_all_numeric_inputs()
    )


def get_valid_subscribers(features: DataFrame) -> DataFrame:
    """Return one valid row per subscriber, materialized because jobs read the result repeatedly."""
    return materialize(deduplicate_subscribers(filter_valid_rows(features)))


@dataclass(frozen=True)
class TrainingSet:
    """A fitted encoding and the feature vectors of its training rows, reusable across fits."""

    encoding: Encoding
    vectors: DataFrame

    @classmethod
    def of(cls, df: DataFrame, for_forests: bool = True) -> TrainingSet:
        """Encode valid feature rows. For forests, materialize them partitioned and ordered by value alone.

        Random forest bootstrap sampling depends on row position. A deterministic layout makes the model
        independent of input partitioning, cluster size, held-out rows and task retries.
        """
        inputs = df.select(*MODEL_INPUTS, "churn")
        if inputs.isEmpty():
            raise ValueError("there are no usable rows to train on")
        if not for_forests:
            encoding = Encoding.learn(inputs)
            return cls(encoding, encoding.apply(inputs))
        encoding, repartitioned_df = run_concurrently(
            df.sparkSession,
            lambda: Encoding.learn(inputs),
            lambda: repartition_deterministically(inputs),
        )
        return cls(
            encoding,
            materialize(
                encoding.apply(sort_partitions_by_category(repartitioned_df)).select(
                    "features", "churn"
                )
            ),
        )

    def fit(self, classifier: Estimator) -> PipelineModel:
        """Fit a classifier. The returned pipeline includes the encoding stages, so it accepts unencoded rows."""
        model = classifier.fit(
            self.vectors.select("features", _label_column(classifier))
        )
        _drop_summary(self.vectors.sparkSession, model)
        return PipelineModel([*self.encoding.stages, model])


def _label_column(classifier: Estimator) -> Column:
    # With no positive examples, a random forest only outputs a churn probability if both classes are declared.
    # Omit this metadata for logistic regression, which would otherwise treat all of those rows as positive.
    binary_label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    metadata = (
        {} if isinstance(classifier, LogisticRegression) else binary_label_metadata
    )
    return col("churn").cast("double").alias("label", metadata=metadata)


def _drop_summary(spark: SparkSession, model: Model) -> None:
    # The training summary references the SparkSession and would be serialized with the model for every
    # scoring task. In Spark 4.1 this fails once the session has observed a metric.
    model._java_obj.setSummary(spark._jvm.scala.Option.empty())
