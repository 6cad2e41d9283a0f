"""Data quality audits for dropped rows, parse failures, imputed values and inconsistent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import audits
from holdfast.operators.profiling import inferred_types
from holdfast.operators.reshape import union_by_name
from holdfast.operators.validation import service_consistency
from holdfast.queries import sql_fragments as sql
from holdfast.schemas import NUMERIC_COLUMNS, SERVICES, SUBSCRIBER_COLUMNS
from holdfast.sources.tables import read_table, read_tables


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and columns at each stage from Bronze to Gold to show where rows are dropped."""
    return audits.stage_sizes(read_table(spark, data_dir, "bronze_subscribers"))


STAGE_AUDIT_SQL = f"""
WITH not_empty AS (
    SELECT nullif(COLUMNS(*), '') FROM bronze_subscribers WHERE concat({sql.comma_separated(SUBSCRIBER_COLUMNS)}) <> ''),
silver AS ({sql.clean_raw_table("bronze_subscribers")})
SELECT 1 AS stage_no, 'bronze' AS stage, count(*) AS n_rows, 21 AS n_columns FROM bronze_subscribers
UNION ALL SELECT 2, 'not_empty', count(*), 21 FROM not_empty
UNION ALL SELECT 3, 'distinct_raw', count(*), 21 FROM (SELECT DISTINCT * FROM not_empty)
UNION ALL SELECT 4, 'silver', count(*), 21 FROM silver
UNION ALL SELECT 5, 'gold_features', count(*), 17 FROM silver
UNION ALL SELECT 6, 'gold_kpis', count(*), 4 FROM (SELECT DISTINCT contract FROM silver)
"""


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each raw column and count its empty, integer, decimal and non-numeric values."""
    tables = read_tables(spark, data_dir, "bronze_subscribers", "legacy_subscribers")
    return union_by_name(
        {name: inferred_types(df) for name, df in tables.items()}, "table_name"
    )


INFER_COLUMN_TYPES_SQL = f"""
WITH texts AS (
    FROM {sql.categories("bronze_subscribers", SUBSCRIBER_COLUMNS, "'bronze_subscribers' AS table_name")}
    UNION ALL
    FROM {sql.categories("legacy_subscribers", sql.LEGACY_COLUMNS, "'legacy_subscribers' AS table_name")}),
kinds AS (
    SELECT *, CASE
        WHEN category IS NULL OR {sql.blank("category")} THEN 'empty'
        WHEN TRY_CAST(regexp_extract(category, '^{sql.WHITE_SPACE}([+-]?[0-9]+){sql.WHITE_SPACE}$', 1) AS BIGINT)
             IS NOT NULL THEN 'integer'
        WHEN {sql.parse_number("category")} IS NOT NULL THEN 'decimal' ELSE 'other' END AS kind
    FROM texts),
columns AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('bronze_subscribers', 'legacy_subscribers'))
SELECT table_name, column_name,
       count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'other') AS n_other,
       CASE WHEN n_other > 0 OR n_empty = count(kind) THEN 'string' WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END
           AS inferred_type
FROM columns LEFT JOIN kinds USING (table_name, column_name) GROUP BY table_name, column_name
"""


def numeric_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw value that fails to parse in the numeric columns."""
    return audits.unparsed_numbers(read_table(spark, data_dir, "bronze_subscribers"))


NUMERIC_PARSE_AUDIT_SQL = f"""
SELECT column_name, category AS raw_value,
       CASE WHEN category IS NULL THEN 'null' WHEN {sql.blank("category")} THEN 'blank' ELSE 'not_a_number' END
           AS reason,
       count(*) AS n_rows, 100 * {sql.safe_divide("count(*)", "(SELECT count(*) FROM bronze_subscribers)")} AS pct
FROM {sql.categories("bronze_subscribers", NUMERIC_COLUMNS)}
WHERE {sql.parse_number("category")} IS NULL GROUP BY column_name, category
"""


def label_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw label is mapped, exposing unrecognised values that silently default to non-churn."""
    return audits.label_mapping(read_table(spark, data_dir, "bronze_subscribers"))


LABEL_MAPPING_AUDIT_SQL = """
SELECT raw_label, CASE WHEN lower(raw_label) = 'yes' THEN 1 ELSE 0 END AS churn,
       CASE lower(raw_label) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS strict_churn, count(*) AS n_rows
FROM (SELECT churn AS raw_label FROM bronze_subscribers) GROUP BY raw_label
"""


def total_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and sum of imputed total charges, and the rule's mean absolute error on known totals."""
    return audits.imputed_totals(read_table(spark, data_dir, "bronze_subscribers"))


TOTAL_IMPUTATION_AUDIT_SQL = f"""
SELECT CASE WHEN total IS NOT NULL THEN 'given' WHEN estimate IS NOT NULL THEN 'imputed' ELSE 'missing' END AS outcome,
       count(*) AS n_rows, sum(coalesce(total, estimate)) AS sum_total, avg(abs(total - estimate)) AS mean_abs_error
FROM (SELECT {sql.parse_number("total_charges")} AS total,
             {sql.parse_number("tenure")} * {sql.parse_number("monthly_charges")} AS estimate FROM bronze_subscribers)
GROUP BY outcome
"""


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer IDs in Bronze, distinguishing exact duplicates from conflicting records."""
    return audits.find_duplicate_keys(read_table(spark, data_dir, "bronze_subscribers"))


DUPLICATE_CUSTOMER_IDS_SQL = f"""
SELECT customer_id, count(*) AS n_rows, count(DISTINCT [{sql.comma_separated(SUBSCRIBER_COLUMNS)}]) AS n_versions,
       concat_ws(',', {sql.comma_separated(
           f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in SUBSCRIBER_COLUMNS)})
           AS differing_columns
FROM bronze_subscribers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
"""


def service_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows where each service column is inconsistent with its parent phone or internet service."""
    return service_consistency(read_table(spark, data_dir, "silver_subscribers"))


def _contradictions_sql(name: str) -> str:
    service_type = "phone" if name == "multiple_lines" else "internet"
    parent_column = f"{service_type}_service"
    sentinel = f"No {service_type} service"
    return f"""
        SELECT '{name}' AS column_name, '{parent_column}' AS parent_column, count(*) AS n_checked,
               count(*) FILTER ({parent_column} = 'No' AND {name} <> '{sentinel}') AS n_marker_missing,
               count(*) FILTER ({parent_column} <> 'No' AND {name} = '{sentinel}') AS n_marker_unexpected
        FROM silver_subscribers WHERE {name} IS NOT NULL AND {parent_column} IS NOT NULL"""


SERVICE_CONSISTENCY_CHECK_SQL = sql.union_all(
    ["multiple_lines", *SERVICES], _contradictions_sql
)
