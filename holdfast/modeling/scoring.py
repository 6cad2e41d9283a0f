"""Batch and streaming model scoring, and model persistence in the model zone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from holdfast.modeling.encoding import has_all_numeric_inputs
from holdfast.operators.campaigns import predictions
from holdfast.operators.features import gold_features
from holdfast.operators.reshape import union_by_name
from holdfast.sources.zones import Zone


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the churn probability ``p_churn`` to each feature row, or null if a numeric input is missing."""
    p_churn = when(has_all_numeric_inputs(), vector_to_array("probability")[1])
    return model.transform(features).select(*features.columns, p_churn.alias("p_churn"))


def score_with_each(
    models: Mapping[str, PipelineModel],
    features: DataFrame,
    keep: Sequence[str] = ("churn",),
) -> DataFrame:
    """Return ``model_name``, the ``keep`` columns and ``p_churn`` for every model and row, without a shuffle."""
    scores_by_model = {
        name: score(model, features).select(*keep, "p_churn")
        for name, model in models.items()
    }
    return union_by_name(scores_by_model, "model_name")


def predict(model: PipelineModel, subscribers: DataFrame) -> DataFrame:
    """Return one prediction per Silver-schema row. Rows missing a numeric input are kept with ``scored`` false."""
    scores = score(model, gold_features(subscribers)).withColumn(
        "scored", has_all_numeric_inputs()
    )
    return predictions(scores, ["customer_id", "scored"])


def save_model(zone: Zone, model: PipelineModel) -> None:
    """Publish the model and its encoding. Scoring jobs read the previous version until the write completes."""
    with zone.new_version() as version_path:
        model.save(version_path)


def load_model(zone: Zone) -> PipelineModel:
    """Load the currently published model."""
    return PipelineModel.load(zone.current())
