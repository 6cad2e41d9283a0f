"""Reporting jobs that audit Bronze, profile Silver and evaluate model scores.

These jobs do not modify any data zone. Each writes its reports concurrently and returns them keyed by name.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from holdfast.concurrency import map_concurrently
from holdfast.operators import (
    association,
    audits,
    campaigns,
    churn_rates,
    decision_quality,
    distributions,
    profiling,
    ranking_quality,
    replicas,
)
from holdfast.operators.cleaning import normalise_names
from holdfast.plans.medallion import read_bronze
from holdfast.schemas import (
    NUMERIC_COLUMNS,
    SCORES,
    SUBSCRIBER_COLUMNS,
    require_columns,
)
from holdfast.sources.scratch import materialize
from holdfast.sources.zones import Lake

log = logging.getLogger(__name__)


def _write_reports(
    lake: Lake, report_builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    return map_concurrently(
        lake.spark,
        lambda name: lake.report(name).replace(report_builders[name]()),
        report_builders,
    )


def inspect_table(df: DataFrame, n_rows: int = 5) -> DataFrame:
    """Log a table's schema and return its first rows in a deterministic order."""
    log.info("columns: %s", ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes))
    return profiling.preview(df, n_rows)


def audit_bronze(lake: Lake) -> dict[str, DataFrame]:
    """Report what cleaning would drop, fail to parse and impute. Review these reports before relying on Silver."""
    bronze = normalise_names(read_bronze(lake))
    require_columns(bronze, ["customer_id", "churn", *NUMERIC_COLUMNS])
    # Materialize to avoid re-parsing the CSV for each report.
    bronze = materialize(bronze)
    report_builders = {
        "stage_sizes": lambda: audits.stage_sizes(bronze),
        "repeated_ids": lambda: audits.find_duplicate_keys(bronze),
        "inferred_types": lambda: profiling.inferred_types(bronze),
        "missing_values": lambda: profiling.missing_values(bronze),
        "unparsed_numbers": lambda: audits.unparsed_numbers(bronze),
        "imputed_totals": lambda: audits.imputed_totals(bronze),
        "label_mapping": lambda: audits.label_mapping(bronze),
    }
    return _write_reports(lake, report_builders)


def explore(lake: Lake) -> dict[str, DataFrame]:
    """Report on data integrity, distributions and associations in Silver.

    Integrity checks and churn rates use all rows. Distributions and associations use deduplicated
    subscribers to avoid overweighting those with many replicas.
    """
    silver = lake["silver"].read()
    require_columns(silver, SUBSCRIBER_COLUMNS)
    silver = silver.select(*SUBSCRIBER_COLUMNS)
    subscribers = materialize(
        profiling.round_senior_flag(replicas.deduplicate_subscribers(silver))
    )
    report_builders = {
        "column_overview": lambda: profiling.column_overview(silver),
        "redundant_pairs": lambda: association.redundant_pairs(subscribers),
        "association_with_churn": lambda: association.association_with_churn(
            subscribers
        ),
        "correlations": lambda: association.pearson_correlations(subscribers),
        "box_plots": lambda: distributions.box_plots(subscribers),
        "histograms": lambda: distributions.histograms(subscribers),
        "class_densities": lambda: distributions.class_densities(subscribers),
        "subscriber_category_rates": lambda: churn_rates.subscriber_category_rates(
            subscribers
        ),
        "category_rates": lambda: churn_rates.ranked_category_rates(silver),
        "quartiles": lambda: profiling.approximate_quartiles(silver, NUMERIC_COLUMNS),
        "key_counts": lambda: replicas.key_counts(silver),
        "labels_per_subscriber": lambda: replicas.labels_per_subscriber(silver),
        "class_balance": lambda: churn_rates.group_shares(silver, ["churn"]),
    }
    return _write_reports(lake, report_builders)


def evaluate_scores(lake: Lake, scores: DataFrame) -> dict[str, DataFrame]:
    """Report ranking and classification metrics, false negatives and campaign value for each model."""
    require_columns(scores, SCORES.names)
    threshold_counts = materialize(ranking_quality.counts_by_threshold(scores))
    report_builders = {
        "model_quality": lambda: ranking_quality.summarise_metrics(threshold_counts),
        "auc_intervals": lambda: ranking_quality.roc_interval(scores),
        "auc_leads": lambda: ranking_quality.compare_auc_roc(scores),
        "model_curves": lambda: ranking_quality.curve_points(threshold_counts),
        "decile_lift": lambda: ranking_quality.decile_lift(threshold_counts),
        "confusion": lambda: decision_quality.confusion(scores),
        "threshold_sweep": lambda: decision_quality.sweep_thresholds(scores),
        "best_threshold": lambda: decision_quality.choose_threshold(scores),
        "calibration": lambda: decision_quality.calibration(scores),
        "blind_spots": lambda: decision_quality.profile_false_negatives(scores),
        "call_list": lambda: campaigns.call_list(scores),
        "revenue_at_risk": lambda: campaigns.revenue_exposure(scores),
    }
    return _write_reports(lake, report_builders)
