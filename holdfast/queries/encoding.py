"""Queries for category vocabularies, feature encoding and input drift checks on new subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.modeling.drift import (
    CONTINUOUS_INPUTS,
    population_stability,
    find_unseen_values,
)
from holdfast.modeling.encoding import (
    CATEGORICAL_INPUTS,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    build_slot_table,
    build_vocabulary_table,
)
from holdfast.operators.features import gold_features
from holdfast.operators.replicas import deduplicate_subscribers
from holdfast.plans.publishing import encode_subscribers
from holdfast.queries import sql_fragments as sql
from holdfast.schemas import SUBSCRIBER_COLUMNS, UNLABELLED
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_table, read_tables
from holdfast.sources.zones import scratch_lake

_DELIVERED_INPUTS = [name for name in CATEGORICAL_INPUTS if name in SUBSCRIBER_COLUMNS]
_VOCABULARY_CTES = f"""
WITH history AS ({sql.features("silver_subscribers")}),
counts AS (
    SELECT column_name, category, count(*) AS n_rows FROM {sql.categories("history", CATEGORICAL_INPUTS)} GROUP BY ALL),
vocabulary AS (
    SELECT *, list_position({list(CATEGORICAL_INPUTS)}, column_name) AS column_no,
           (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) - 1)::INTEGER AS category_no
    FROM counts WHERE category IS NOT NULL)
"""


def _read_history_and_current(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(
        read_tables(
            spark, data_dir, "silver_subscribers", "current_subscribers"
        ).values()
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary of the nine categorical model inputs, indexed by descending frequency."""
    return build_vocabulary_table(
        gold_features(read_table(spark, data_dir, "silver_subscribers"))
    )


CATEGORY_INDEX_SQL = f"""{_VOCABULARY_CTES}
SELECT column_name, category_no, category, n_rows FROM vocabulary
UNION ALL
SELECT column_name, count(category)::INTEGER, NULL, coalesce(max(n_rows) FILTER (category IS NULL), 0)
FROM (SELECT unnest({list(CATEGORICAL_INPUTS)}) AS column_name) LEFT JOIN counts USING (column_name) GROUP BY column_name
"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new subscribers as feature vectors, using one-hot vocabularies fitted on Silver."""
    return encode_subscribers(
        scratch_lake(spark), *_read_history_and_current(spark, data_dir)
    )


FEATURE_VECTORS_SQL = f"""{_VOCABULARY_CTES},
newcomers AS (
    SELECT *, (SELECT coalesce(list({{'no': column_no, 'value': category}} ORDER BY column_no, category_no), [])
               FROM vocabulary) AS slots
    FROM ({sql.features("current_subscribers", UNLABELLED.names)}))
SELECT customer_id, CASE WHEN {" AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_INPUTS)} THEN
           [([{sql.comma_separated(CATEGORICAL_INPUTS)}][slot.no] IS NOT DISTINCT FROM slot.value)::DOUBLE FOR slot IN slots]
           || [{sql.comma_separated(NUMERIC_INPUTS)}] END AS features
FROM newcomers
"""


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feature vector slot to its source column and category."""
    return build_slot_table(
        gold_features(read_table(spark, data_dir, "silver_subscribers"))
    )


FEATURE_SLOTS_SQL = f"""{_VOCABULARY_CTES}
SELECT (row_number() OVER (
           ORDER BY list_position({[*CATEGORICAL_INPUTS, *NUMERIC_INPUTS]}, column_name), category_no) - 1)::INTEGER
           AS slot_no, column_name, category
FROM (FROM vocabulary UNION ALL BY NAME SELECT unnest({list(NUMERIC_INPUTS)}) AS column_name)
"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary categories among new subscribers. Run before scoring."""
    return find_unseen_values(
        *_read_history_and_current(spark, data_dir), _DELIVERED_INPUTS
    )


UNSEEN_CATEGORIES_SQL = f"""{_VOCABULARY_CTES}
SELECT column_name, category, count(*) AS n_rows,
       100 * {sql.safe_divide("count(*)", "(SELECT count(*) FROM current_subscribers)")} AS pct
FROM {sql.categories("current_subscribers", _DELIVERED_INPUTS, "customer_id")}
ANTI JOIN vocabulary USING (column_name, category) GROUP BY column_name, category
"""


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift (PSI) of each model input between Silver and new subscribers. Run before scoring."""
    history, current = _read_history_and_current(spark, data_dir)
    return population_stability(
        materialize(gold_features(deduplicate_subscribers(history))),
        gold_features(current),
    )


def _drift_bins_sql(name: str) -> str:
    # Compute positions in integer tenths, because quantile_cont can return slightly less than an exact decile value.
    bin_edges = f"""(
        SELECT [xs[tenths // 10 + 1] + tenths % 10 / 10 * (xs[(tenths + 9) // 10 + 1] - xs[tenths // 10 + 1])
                FOR tenths IN [decile * (len(xs) - 1) FOR decile IN range(1, 10)]]
        FROM (SELECT list({name} ORDER BY {name}) AS xs FROM history WHERE {name} IS NOT NULL))"""
    decile = f"CASE WHEN {name} IS NOT NULL THEN len([edge FOR edge IN {bin_edges} IF {name} > edge]) END"
    return f"""
        SELECT '{name}' AS column_name, count(churn) + 0.5 AS n_old, count(*) - count(churn) + 0.5 AS n_new
        FROM everyone GROUP BY {decile if name in CONTINUOUS_INPUTS else name}"""


INPUT_DRIFT_SQL = f"""
WITH history AS ({sql.features(f"({sql.DEDUPLICATED_SUBSCRIBERS})")}),
everyone AS (FROM history UNION ALL BY NAME {sql.features("current_subscribers", UNLABELLED.names)}),
shares AS (
    SELECT column_name, n_old / sum(n_old) OVER input AS p, n_new / sum(n_new) OVER input AS q
    FROM ({sql.union_all(MODEL_INPUTS, _drift_bins_sql)}) WINDOW input AS (PARTITION BY column_name))
SELECT column_name, count(*) AS n_bins, sum((p - q) * ln(p / q)) AS psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'drifting' ELSE 'shifted' END AS verdict
FROM shares GROUP BY column_name
"""
