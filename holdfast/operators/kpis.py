"""Business KPIs for the retention dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    count,
    count_if,
    desc,
    grouping,
    lit,
    when,
)

from holdfast.functions.numbers import finite_or_null, percent, ratio, rounded_percent
from holdfast.functions.outcomes import churn_counts, is_churned
from holdfast.functions.text import concat_matching_names
from holdfast.schemas import SchemaError, existing_columns

KPI_GROUPINGS = ("contract", "tenure_bucket")
SEGMENTS = ("contract", "tenure_bucket", "internet_service")


def kpi_table(features: DataFrame, group_by: str | None = None) -> DataFrame:
    """Compute row count, churn percentage and mean monthly revenue per group, using the dashboard's column names.

    Groups by contract by default, falling back to tenure bucket if that column is missing. The result is empty
    without a label column, and omits revenue without monthly charges. Supports streaming.
    """
    candidate_cols = [group_by] if group_by else KPI_GROUPINGS
    group_cols = existing_columns(features, candidate_cols)
    if "churn" not in features.columns:
        features = features.limit(0).withColumn("churn", lit(0))
        if not group_cols:
            features = features.withColumn(candidate_cols[0], lit(""))
            group_cols = candidate_cols
    if not group_cols:
        raise SchemaError(f"KPIs need one of the columns {', '.join(candidate_cols)}")

    kpi_exprs = {
        "nb_clients": count("*"),
        "taux_churn_pct": rounded_percent(count_if(is_churned()), count("*")),
    }
    if "monthly_charges" in features.columns:
        kpi_exprs["revenu_moyen_mensuel"] = F.round(
            avg(finite_or_null("monthly_charges")), 2
        )
    return features.groupBy(group_cols[0]).agg(
        *[expr.alias(name) for name, expr in kpi_exprs.items()]
    )


def sort_by_churn_desc(kpis: DataFrame) -> DataFrame:
    """Sort KPIs by descending churn for the dashboard. Applied on read, as Parquet does not preserve row order."""
    return kpis.orderBy(desc("taux_churn_pct"), asc_nulls_last(kpis.columns[0]))


def segment_kpis(features: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """Compute a KPI cube over ``segments``. ``grouped_by`` distinguishes subtotals from null values."""
    charges = finite_or_null("monthly_charges")
    # Pre-aggregate at the finest grain so the cube does not replicate input rows for each grouping set.
    pre_aggregated_df = features.groupBy(*segments).agg(
        *churn_counts(),
        F.sum(charges).alias("charges"),
        count(charges).alias("n_charges"),
    )
    grouping_set = concat_matching_names(
        {name: grouping(name) == 0 for name in segments}
    )
    totals = pre_aggregated_df.cube(*segments).agg(
        when(grouping_set == "", "all").otherwise(grouping_set).alias("grouped_by"),
        F.sum("n_rows").alias("n_rows"),
        percent(F.sum("n_churned"), F.sum("n_rows")).alias("churn_pct"),
        ratio(F.sum("charges"), F.sum("n_charges")).alias("avg_monthly_charges"),
    )
    return totals.select(
        "grouped_by", *segments, "n_rows", "churn_pct", "avg_monthly_charges"
    )
