"""Encode Gold features as numeric feature vectors for modeling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizer,
    CountVectorizerModel,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    concat,
    desc,
    expr,
    lit,
    transform,
    when,
    xxhash64,
)

from holdfast.functions.draws import row_hash
from holdfast.operators.joins import LookupTable
from holdfast.operators.ordering import rank_within
from holdfast.operators.reshape import (
    aggregate_by_category,
    category_counts,
    create_small_table,
)

# The model's inputs, in feature vector order.
CATEGORICAL_INPUTS = (
    "partner",
    "dependents",
    "contract",
    "payment_method",
    "internet_service",
    "online_security",
    "tech_support",
    "paperless_billing",
    "tenure_bucket",
)
NUMERIC_INPUTS = (
    "tenure",
    "monthly_charges",
    "avg_monthly_spend",
    "num_services",
    "senior_citizen",
)
MODEL_INPUTS = (*CATEGORICAL_INPUTS, *NUMERIC_INPUTS)

# The maximum vector length. This is only an upper bound: Spark ML sizes the vocabulary by the terms it finds.
_MAX_VOCAB_SIZE = 2**31 - 1


def has_all_numeric_inputs() -> Column:
    """Check whether a row can be encoded. Categorical inputs may be null, but numeric inputs may not."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_INPUTS))


def sort_partitions_by_category(features: DataFrame) -> DataFrame:
    """Sort each partition deterministically so that rows with the same categories are adjacent.

    These rows follow the same paths through a random forest, which improves CPU cache locality and cuts
    training time by about a third.
    """
    hashes = {
        "_categories": xxhash64(*CATEGORICAL_INPUTS),
        "_row": row_hash(features.columns),
    }
    return (
        features.withColumns(hashes)
        .sortWithinPartitions("_categories", "tenure", "_row")
        .drop(*hashes)
    )


def build_vocabulary_table(
    features: DataFrame, columns: Sequence[str] = CATEGORICAL_INPUTS
) -> DataFrame:
    """Index each column's values from 0 by descending frequency, with a final entry for unknown values."""
    # A zero-weight row of nulls adds the entry for unknown values to every column.
    unknown = create_small_table(features.sparkSession, [(0,)], "weight int")
    weighted = features.select(*columns, lit(1).alias("weight")).unionByName(
        unknown, allowMissingColumns=True
    )
    counts = aggregate_by_category(weighted, columns, F.sum("weight").alias("n_rows"))
    ranked = rank_within(
        counts, ["column_name"], [col("category").isNull(), desc("n_rows"), "category"]
    )
    return ranked.select(
        "column_name", (col("rank_no") - 1).alias("category_no"), "category", "n_rows"
    )


def build_slot_table(features: DataFrame) -> DataFrame:
    """Assign ``build_feature_arrays`` slots: each input's categories by descending frequency, then numeric inputs."""
    categories = category_counts(features, CATEGORICAL_INPUTS).filter(
        col("category").isNotNull()
    )
    numeric_inputs = create_small_table(
        features.sparkSession,
        [(name,) for name in NUMERIC_INPUTS],
        "column_name string",
    )
    order = [
        array_position(lit(list(MODEL_INPUTS)), col("column_name")),
        desc("n_rows"),
        "category",
    ]
    ranked = rank_within(
        categories.unionByName(numeric_inputs, allowMissingColumns=True), [], order
    )
    return ranked.select(
        (col("rank_no") - 1).alias("slot_no"), "column_name", "category"
    )


def build_feature_arrays(
    features: DataFrame, slots: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and a plain feature array in the layout from ``build_slot_table``.

    The array is null if any numeric input is missing.
    """
    slot_lookup = LookupTable(
        slots.filter(col("category").isNotNull()), ["column_name", "category"]
    )
    df = features.select(*dict.fromkeys([*keep, *MODEL_INPUTS]))
    for name in CATEGORICAL_INPUTS:
        keyed = df.withColumns({"column_name": lit(name), "category": col(name)})
        df = slot_lookup.join(keyed, "left").withColumnRenamed(
            "slot_no", f"{name}_slot"
        )
    zeros = array_repeat(lit(0), slot_lookup.rows.count())
    active_slots = [col(f"{name}_slot") for name in CATEGORICAL_INPUTS]
    one_hot = transform(
        zeros, lambda _, slot: when(slot.isin(active_slots), 1.0).otherwise(0.0)
    )
    feature_array = concat(one_hot, array(*NUMERIC_INPUTS).cast("array<double>"))
    return df.select(
        *keep, when(has_all_numeric_inputs(), feature_array).alias("features")
    )


@dataclass(frozen=True)
class Encoding:
    """Pipeline stages that one-hot encode the categorical inputs and append the numeric inputs.

    Each row is treated as a bag of ``column=value`` terms. Apart from slot order, the vectors match those of a
    ``StringIndexer`` and ``OneHotEncoder`` per column, at a fraction of the cost. The empty string, on which those
    fail, is an ordinary category. A null or unseen category sets no slot. A null numeric input becomes NaN.
    """

    stages: Sequence[Transformer]

    @classmethod
    def learn(cls, features: DataFrame) -> Encoding:
        """Fit the encoding on all categories, regardless of cardinality. Their slots are in alphabetical order."""
        terms = ", ".join(f"concat('{name}=', {name})" for name in CATEGORICAL_INPUTS)
        term_builder = SQLTransformer(
            statement=f"SELECT *, array_compact(array({terms})) AS terms FROM __THIS__"
        )
        vectorizer = CountVectorizer(inputCol="terms", vocabSize=_MAX_VOCAB_SIZE)
        assembler = VectorAssembler(
            inputCols=["one_hot", *NUMERIC_INPUTS],
            outputCol="features",
            handleInvalid="keep",
        )
        combinations = features.select(*CATEGORICAL_INPUTS).distinct()
        # Sort for determinism: Spark breaks frequency ties by task completion order, and forests sample features by slot.
        vocabulary = sorted(
            vectorizer.fit(term_builder.transform(combinations)).vocabulary
        )
        return cls(
            [
                term_builder,
                CountVectorizerModel.from_vocabulary(vocabulary, "terms", "one_hot"),
                assembler,
            ]
        )

    @classmethod
    def of(cls, model: PipelineModel) -> Encoding:
        """Extract the encoding stages from a fitted pipeline."""
        return cls(model.stages[:-1])

    @property
    def slots(self) -> list[tuple[str, str | None]]:
        """The source column and category of each vector slot. The category is None for numeric inputs."""
        one_hot = [tuple(term.split("=", 1)) for term in self.stages[1].vocabulary]
        return [*one_hot, *((name, None) for name in NUMERIC_INPUTS)]

    def apply(self, features: DataFrame) -> DataFrame:
        """Encode each row, adding its vector as the ``features`` column."""
        return PipelineModel(list(self.stages)).transform(features)
