"""Queries that build the Bronze, Silver and Gold zones and the dashboard KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.cleaning import clean
from holdfast.operators.features import gold_features
from holdfast.operators.kpis import SEGMENTS, kpi_table, segment_kpis
from holdfast.operators.reshape import union_by_name
from holdfast.plans import intake, medallion
from holdfast.queries import sql_fragments as sql
from holdfast.schemas import SUBSCRIBER_COLUMNS, TEXT_CATEGORICAL_COLUMNS
from holdfast.sources.tables import read_table, table_path
from holdfast.sources.zones import scratch_lake, session_lake


def ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amplify the source 100x, write it to Bronze as CSV, and read it back."""
    return medallion.ingest(
        scratch_lake(spark), read_table(spark, data_dir, "source_subscribers")
    ).rows


def ingest_faithful_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source to Bronze without amplification, and read it back with the source schema."""
    return medallion.ingest(
        scratch_lake(spark), read_table(spark, data_dir, "source_subscribers"), factor=1
    ).rows


INGEST_FAITHFUL_COPY_SQL = f"""
SELECT * REPLACE ({sql.comma_separated(
    f"nullif({name}, '') AS {name}" for name in ("customer_id", *TEXT_CATEGORICAL_COLUMNS, "total_charges", "churn"))})
FROM source_subscribers
"""


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw rows into Bronze, clean them, and publish the Silver table for SQL users."""
    lake = session_lake(spark)
    medallion.ingest(lake, read_table(spark, data_dir, "bronze_subscribers"), factor=1)
    return medallion.build_silver(lake, require_all_columns=True).rows


BRONZE_TO_SILVER_SQL = sql.clean_raw_table("bronze_subscribers")


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Gold features and KPIs as directories and catalog tables, and return the features."""
    lake = session_lake(spark, silver=table_path(data_dir, "silver_subscribers"))
    features, _ = medallion.build_gold(lake)
    return features.rows


SILVER_TO_GOLD_SQL = sql.features("silver_subscribers")


def kpi_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard KPI table: row count, churn rate and mean monthly revenue per contract."""
    lake = session_lake(spark)
    return medallion.build_kpis(
        lake, read_table(spark, data_dir, "silver_subscribers")
    ).rows


_KPIS = f"""count(*) AS nb_clients, {sql.rounded_percent(sql.N_CHURNED, "count(*)")} AS taux_churn_pct,
    round(avg({sql.finite_or_null("monthly_charges")}), 2) AS revenu_moyen_mensuel"""

KPI_BY_CONTRACT_SQL = (
    f"SELECT contract, {_KPIS} FROM silver_subscribers GROUP BY contract"
)


def medallion_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every zone from the source, and return the published KPIs."""
    lake = session_lake(spark)
    return medallion.rebuild(lake, read_table(spark, data_dir, "source_subscribers"))[
        -1
    ].rows


def reduced_schema_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a raw dataset with a reduced schema through the Silver and Gold feature stages."""
    lake = scratch_lake(spark)
    medallion.build_silver(lake, read_table(spark, data_dir, "legacy_subscribers"))
    return medallion.build_features(lake).rows


REDUCED_SCHEMA_TO_GOLD_SQL = sql.features(
    f"({sql.clean_raw_table('legacy_subscribers', sql.LEGACY_COLUMNS)})",
    sql.LEGACY_COLUMNS,
)


def kpi_fallback_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by tenure bucket when the contract column is missing. Unlabelled inputs produce no rows."""
    legacy_df = kpi_table(
        gold_features(clean(read_table(spark, data_dir, "legacy_subscribers")))
    )
    current_df = kpi_table(read_table(spark, data_dir, "current_subscribers"))
    combined_df = union_by_name(
        {"legacy_subscribers": legacy_df, "current_subscribers": current_df},
        "source_table",
    )
    return combined_df.select("source_table", *legacy_df.columns)


KPI_FALLBACK_GROUPING_SQL = f"""
SELECT 'legacy_subscribers' AS source_table, tenure_bucket, {_KPIS}
FROM ({REDUCED_SCHEMA_TO_GOLD_SQL}) GROUP BY tenure_bucket
"""


def catalog_segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the features, then query the catalog for segment KPIs with all subtotals for dashboard drill-downs."""
    lake = session_lake(spark, silver=table_path(data_dir, "silver_subscribers"))
    medallion.build_features(lake)
    return segment_kpis(lake["features"].table.read(spark))


CATALOG_SEGMENT_KPIS_SQL = f"""
SELECT coalesce(nullif(concat_ws(',',
           {sql.comma_separated(f"CASE WHEN grouping({name}) = 0 THEN '{name}' END" for name in SEGMENTS)}), ''), 'all')
           AS grouped_by,
       {sql.comma_separated(SEGMENTS)}, count(*) AS n_rows, 100 * {sql.safe_divide(sql.N_CHURNED, "count(*)")} AS churn_pct,
       avg(monthly_charges) AS avg_monthly_charges
FROM ({SILVER_TO_GOLD_SQL}) GROUP BY CUBE ({sql.comma_separated(SEGMENTS)}) HAVING count(*) > 0
"""


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into a stored copy of Silver, and return the result with each row's merge action."""
    lake = scratch_lake(spark, silver=table_path(data_dir, "silver_subscribers"))
    return intake.merge_into_silver(
        lake, read_table(spark, data_dir, "subscriber_updates")
    )


WINNING_UPDATES_SQL = """
SELECT * FROM subscriber_updates WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
"""

SILVER_UPSERT_SQL = f"""
WITH winners AS ({WINNING_UPDATES_SQL})
SELECT {sql.comma_separated(SUBSCRIBER_COLUMNS)}, update_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM silver_subscribers) THEN 'updated' ELSE 'inserted' END
           AS merge_action
FROM winners
UNION ALL
SELECT *, NULL, 'kept' FROM silver_subscribers ANTI JOIN winners USING (customer_id)
"""
