"""Ingestion queries: branch CSV exports, sources with different schemas, and row validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.exports import normalised_headers, validate_exports
from holdfast.operators.reshape import union_by_name
from holdfast.plans.intake import load_exports, validate_and_quarantine
from holdfast.queries import sql_fragments as sql
from holdfast.schemas import NUMERIC_COLUMNS, SUBSCRIBER_COLUMNS
from holdfast.sources.tables import read_table, read_tables
from holdfast.sources.zones import scratch_lake

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_HEADER_MATCH_KEYS = [name.replace("_", "") for name in SUBSCRIBER_COLUMNS]
_EXPORTS_CTES = rf"""
WITH files AS (
    SELECT file_name, [line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line <> ''] AS lines
    FROM export_files),
lines AS (SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files),
split AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(',' || line, ',{_CSV_FIELD_PATTERN}', 1)] END AS fields
    FROM lines),
headers AS (
    SELECT files.file_name, coalesce(fields, []) AS names,
           [lower(regexp_replace(name, '[ _]', '', 'g')) FOR name IN coalesce(fields, [])] AS match_keys
    FROM files LEFT JOIN split ON split.file_name = files.file_name AND line_no = 1),
records AS (
    SELECT *, len(fields) IS DISTINCT FROM len(names) AS malformed
    FROM split JOIN headers USING (file_name) WHERE line_no > 1)
"""


def csv_exports_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports with different headers into one raw table, quarantining malformed lines."""
    return load_exports(
        scratch_lake(spark), read_table(spark, data_dir, "export_files")
    ).accepted


CSV_EXPORTS_READ_SQL = f"""{_EXPORTS_CTES}
SELECT file_name, {sql.comma_separated(
    f"nullif(fields[list_position(match_keys, '{key}')], '') AS {name}"
    for name, key in zip(SUBSCRIBER_COLUMNS, _HEADER_MATCH_KEYS))}
FROM records WHERE NOT malformed
"""


def csv_exports_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports and return the quarantined lines for the branches to correct."""
    return load_exports(
        scratch_lake(spark), read_table(spark, data_dir, "export_files")
    ).quarantined


CSV_EXPORTS_QUARANTINE_SQL = f"{_EXPORTS_CTES} SELECT file_name, line AS malformed_line FROM records WHERE malformed"


def csv_exports_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header and records against the raw schema before loading it."""
    return validate_exports(read_table(spark, data_dir, "export_files"))


CSV_EXPORTS_VALIDATION_SQL = f"""{_EXPORTS_CTES},
counts AS (
    SELECT file_name, len(names)::INTEGER AS n_columns, len(list_intersect(match_keys, {_HEADER_MATCH_KEYS}))::INTEGER AS n_matched,
           (SELECT count(*) FROM records WHERE file_name = headers.file_name) AS n_records,
           (SELECT count(*) FROM records WHERE file_name = headers.file_name AND malformed) AS n_malformed
    FROM headers)
SELECT file_name, n_columns, n_records, n_malformed, 21 - n_matched AS n_missing_columns,
       n_columns - n_matched AS n_surplus_columns, n_malformed = 0 AND n_matched = 21 AND n_columns = 21 AS conforms
FROM counts
"""


def snake_case_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each export's header to snake_case and flag any resulting name collisions."""
    return normalised_headers(read_table(spark, data_dir, "export_files"))


SNAKE_CASE_HEADERS_SQL = rf"""{_EXPORTS_CTES},
raw AS (
    SELECT file_name, generate_subscripts(names, 1)::INTEGER AS column_no, unnest(names) AS raw_name FROM headers),
stripped AS (SELECT *, regexp_replace(raw_name, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g') AS name FROM raw),
marked AS (
    SELECT *, array_to_string([
        CASE WHEN i > 1 AND (regexp_full_match(name[i - 1:i], '[a-z0-9][A-Z]')
                             OR regexp_full_match(name[i:i + 1], '[A-Z][a-z]'))
             THEN '_' || name[i] ELSE name[i] END FOR i IN range(1, length(name) + 1)], '') AS words
    FROM stripped)
SELECT file_name, column_no, raw_name, lower(regexp_replace(coalesce(words, ''), '[ _]+', '_', 'g')) AS column_name,
       count(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides
FROM marked
"""


def union_sources_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the two raw sources by column name."""
    return union_by_name(
        read_tables(spark, data_dir, "bronze_subscribers", "legacy_subscribers"),
        "source_table",
    )


UNION_SOURCES_BY_NAME_SQL = """
SELECT 'bronze_subscribers' AS source_table, * FROM bronze_subscribers
UNION ALL BY NAME
SELECT 'legacy_subscribers' AS source_table, * FROM legacy_subscribers
"""


def schema_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw rows to accepted and quarantine directories, and return each quarantined row's failed columns."""
    raw_df, allowed_values_df = read_tables(
        spark, data_dir, "bronze_subscribers", "allowed_values"
    ).values()
    result = validate_and_quarantine(scratch_lake(spark), raw_df, allowed_values_df)
    return result.quarantined.select("customer_id", "failed_columns", "n_failed")


def _is_valid_sql(name: str) -> str:
    if name == "customer_id":
        return f"NOT {sql.blank(name)}"
    if name == "total_charges":
        return f"{name} IS NULL OR {sql.blank(name)} OR {sql.parse_number(name)} >= 0"
    if name in NUMERIC_COLUMNS:
        return f"{sql.parse_number(name)} >= 0"
    return f"{name} IN (SELECT allowed_value FROM allowed_values WHERE column_name = '{name}')"


SCHEMA_VALIDATION_QUARANTINE_SQL = f"""
SELECT customer_id, failed_columns, len(string_split(failed_columns, ','))::INTEGER AS n_failed
FROM (
    SELECT customer_id, concat_ws(',', {sql.comma_separated(
        f"CASE WHEN {_is_valid_sql(name)} THEN NULL ELSE '{name}' END" for name in SUBSCRIBER_COLUMNS)}) AS failed_columns
    FROM bronze_subscribers)
WHERE failed_columns <> ''
"""
