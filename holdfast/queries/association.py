"""Association queries that identify churn predictors and redundant columns, using deduplicated subscribers."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import association
from holdfast.operators.profiling import round_senior_flag
from holdfast.queries import sql_fragments as sql
from holdfast.queries.replicas import one_row_per_subscriber
from holdfast.schemas import TEXT_CATEGORICAL_COLUMNS

_CANDIDATES = list(association.CANDIDATE_CATEGORICAL_COLUMNS)
_CONTINGENCY_CTES = f"""
WITH subscribers AS (SELECT * REPLACE (churn::VARCHAR AS churn) FROM ({sql.DEDUPLICATED_SUBSCRIBERS})),
answers AS (FROM {sql.categories("subscribers", (*TEXT_CATEGORICAL_COLUMNS, "churn"), "base_id")} WHERE category IS NOT NULL),
observed AS (
    SELECT x.column_name AS column_a, y.column_name AS column_b, x.category AS a, y.category AS b, count(*) AS n_cell
    FROM answers x JOIN answers y ON x.base_id IS NOT DISTINCT FROM y.base_id GROUP BY ALL),
cells AS (
    SELECT *, coalesce(n_cell, 0) AS n_observed, n_a::DOUBLE * n_b / n AS n_expected
    FROM (SELECT column_a, column_b, sum(n_cell)::BIGINT AS n FROM observed GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, a, sum(n_cell)::BIGINT AS n_a FROM observed GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, b, sum(n_cell)::BIGINT AS n_b FROM observed GROUP BY ALL)
    NATURAL LEFT JOIN observed),
strengths AS (
    SELECT column_a, column_b, n AS n_subscribers,
           sqrt(sum((n_observed - n_expected) ** 2 / n_expected) / n
                / greatest(1, least(count(DISTINCT a), count(DISTINCT b)) - 1)) AS cramers_v
    FROM cells GROUP BY column_a, column_b, n)
"""


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns and the label to find predictors and collinear pairs."""
    return association.pearson_correlations(
        round_senior_flag(one_row_per_subscriber(spark, data_dir))
    )


def _correlation_sql(pair: tuple[str, str]) -> str:
    a, b = pair
    return f"""
        SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS pearson_r
        FROM subscribers WHERE isfinite({a}) AND isfinite({b})"""


PEARSON_MATRIX_SQL = f"""
WITH subscribers AS (SELECT * REPLACE (round(senior_citizen) AS senior_citizen) FROM ({sql.DEDUPLICATED_SUBSCRIBERS}))
{sql.union_all(product(association.CORRELATED_COLUMNS, repeat=2), _correlation_sql)}
"""


def contingency_with_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contingency tables of the nine candidate columns against churn, with marginals and expected counts."""
    return association.contingency(one_row_per_subscriber(spark, data_dir))


CONTINGENCY_WITH_CHURN_SQL = f"""{_CONTINGENCY_CTES}
SELECT column_a AS column_name, a AS category, b::INTEGER AS churn, n_observed, n_a AS n_category, n_b AS n_label,
       n_expected
FROM cells WHERE column_b = 'churn' AND column_a IN {_CANDIDATES}
"""


def cramers_v_with_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the nine candidate categorical columns by their association with churn (Cramér's V)."""
    return association.association_with_churn(one_row_per_subscriber(spark, data_dir))


def _ranking_sql(columns: list[str]) -> str:
    return f"""{_CONTINGENCY_CTES}
    SELECT column_name, coalesce(n_subscribers, 0) AS n_subscribers, cramers_v,
           (row_number() OVER (ORDER BY round(cramers_v, 9) DESC NULLS LAST, column_name))::INTEGER AS rank_no
    FROM (SELECT unnest({columns}) AS column_name) LEFT JOIN strengths ON column_a = column_name AND column_b = 'churn'
    """


CRAMERS_V_WITH_CHURN_SQL = _ranking_sql(_CANDIDATES)


def top_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all fifteen string categorical columns by association with churn and return the top three."""
    return association.association_with_churn(
        one_row_per_subscriber(spark, data_dir), TEXT_CATEGORICAL_COLUMNS, top=3
    )


TOP_ASSOCIATIONS_SQL = (
    f"{_ranking_sql(list(TEXT_CATEGORICAL_COLUMNS))} QUALIFY rank_no <= 3"
)


def cramers_v_redundant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of categorical columns whose Cramér's V is high enough to make one of them redundant."""
    return association.redundant_pairs(one_row_per_subscriber(spark, data_dir))


CRAMERS_V_REDUNDANT_PAIRS_SQL = f"""{_CONTINGENCY_CTES}
SELECT * FROM strengths WHERE column_a < column_b AND 'churn' NOT IN (column_a, column_b) AND cramers_v > 0.5
"""


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen categorical features, flagging those that are weak or redundant with a stronger feature."""
    return association.screen_features(one_row_per_subscriber(spark, data_dir))


FEATURE_SCREENING_SQL = f"""{_CONTINGENCY_CTES},
ranked AS (
    SELECT column_name, coalesce(cramers_v, 0) AS v_churn,
           row_number() OVER (ORDER BY round(coalesce(cramers_v, 0), 9) DESC, column_name) AS place
    FROM (SELECT unnest({list(TEXT_CATEGORICAL_COLUMNS)}) AS column_name)
    LEFT JOIN strengths ON column_a = column_name AND column_b = 'churn'),
screened AS (
    SELECT column_name, v_churn, (
        SELECT arg_min(earlier.column_name, earlier.place)
        FROM ranked earlier JOIN strengths ON column_a = earlier.column_name
        WHERE column_b = ranked.column_name AND earlier.place < ranked.place AND cramers_v > 0.5) AS redundant_with
    FROM ranked)
SELECT *, CASE WHEN v_churn < 0.05 THEN 'weak' WHEN redundant_with IS NOT NULL THEN 'redundant' ELSE 'keep' END
              AS verdict
FROM screened
"""
