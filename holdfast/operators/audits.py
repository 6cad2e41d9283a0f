"""Data quality audits of the rows, values and labels that cleaning drops, nulls out or imputes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from holdfast.functions.numbers import is_number, percent
from holdfast.functions.text import is_blank, named, concat_matching_names
from holdfast.operators import cleaning
from holdfast.operators.features import gold_features
from holdfast.operators.joins import LookupTable, global_aggregate
from holdfast.operators.kpis import kpi_table
from holdfast.operators.reshape import melt
from holdfast.schemas import MEASURE_COLUMNS, NUMERIC_COLUMNS


def stage_sizes(bronze_df: DataFrame) -> DataFrame:
    """Return the row and column counts at each stage from Bronze to Gold.

    Bronze is scanned once. Each deduplication step carries its input row counts forward as weights.
    """
    raw_df = bronze_df.transform(cleaning.normalise_names).transform(
        cleaning.empty_text_to_null
    )
    columns = [named(name) for name in raw_df.columns]
    distinct_raw_df = raw_df.groupBy(*columns).agg(count("*").alias("_n_raw"))
    silver_df = (
        cleaning.cast_and_impute(
            distinct_raw_df.withColumn("_kept", ~cleaning.is_empty_row(raw_df))
        )
        .groupBy("_kept", *columns)
        .agg(F.sum("_n_raw").alias("_n_raw"), count("*").alias("_n_distinct"))
    )
    weight_columns = ["_kept", "_n_raw", "_n_distinct"]
    features = gold_features(silver_df, carry=weight_columns)
    kpi_columns = kpi_table(features).columns
    group_counts = features.groupBy("_kept", kpi_columns[0]).agg(
        F.sum("_n_raw").alias("n_raw"),
        F.sum("_n_distinct").alias("n_distinct"),
        count("*").alias("n_clean"),
    )

    non_empty_flag = col("_kept").cast("int")
    stages = (
        ("bronze", col("n_raw"), len(columns)),
        ("not_empty", non_empty_flag * col("n_raw"), len(columns)),
        ("distinct_raw", non_empty_flag * col("n_distinct"), len(columns)),
        ("silver", non_empty_flag * col("n_clean"), len(columns)),
        (
            "gold_features",
            non_empty_flag * col("n_clean"),
            len(features.columns) - len(weight_columns),
        ),
        (
            "gold_kpis",
            non_empty_flag if "churn" in raw_df.columns else lit(0),
            len(kpi_columns),
        ),
    )
    stage_structs = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            zeroifnull(F.sum(n_rows)).alias("n_rows"),
            lit(n_columns).alias("n_columns"),
        )
        for stage_no, (stage, n_rows, n_columns) in enumerate(stages, start=1)
    ]
    return group_counts.agg(array(*stage_structs).alias("lines")).select(
        inline("lines")
    )


def unparsed_numbers(
    raw_df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return the raw values in ``columns`` that parse to null, with the reason and frequency of each."""
    unparsed_df = melt(raw_df, columns).filter(isnull("value") | ~is_number("value"))
    reason = (
        when(isnull("raw_value"), "null")
        .when(is_blank("raw_value"), "blank")
        .otherwise("not_a_number")
    )
    return (
        unparsed_df.groupBy("column_name", col("value").alias("raw_value"))
        .agg(count("*").alias("n_rows"))
        .select(
            "column_name",
            "raw_value",
            reason.alias("reason"),
            "n_rows",
            percent("n_rows", global_aggregate(raw_df, count("*"))).alias("pct"),
        )
    )


def label_mapping(raw_df: DataFrame) -> DataFrame:
    """Return each raw label with its lenient and strict encodings, which differ for unknown labels."""
    label_counts = raw_df.groupBy(col("churn").alias("raw_label")).agg(
        count("*").alias("n_rows")
    )
    return label_counts.select(
        "raw_label",
        cleaning.label_of("raw_label").alias("churn"),
        cleaning.label_of("raw_label", strict=True).alias("strict_churn"),
        "n_rows",
    )


def imputed_totals(raw_df: DataFrame) -> DataFrame:
    """Count given, imputed and missing totals, and report the estimate's mean absolute error on the given ones."""
    total = col("total_charges")
    estimate = cleaning.estimated_total_charges()
    outcome = (
        when(total.isNotNull(), "given")
        .when(estimate.isNotNull(), "imputed")
        .otherwise("missing")
    )
    return (
        cleaning.parse_numbers(raw_df, MEASURE_COLUMNS)
        .groupBy(outcome.alias("outcome"))
        .agg(
            count("*").alias("n_rows"),
            F.sum(coalesce(total, estimate)).alias("sum_total"),
            avg(F.abs(total - estimate)).alias("mean_abs_error"),
        )
    )


def find_duplicate_keys(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Return each duplicated non-null key with its row count, distinct version count and differing columns."""
    # Most keys are unique, so find duplicates from the key column alone to avoid shuffling full rows.
    duplicate_keys = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(col("count") > 1)
        .select(key)
    )
    versions = (
        LookupTable(duplicate_keys, [key])
        .join(df, "left_semi")
        .groupBy(*map(named, df.columns))
        .agg(count("*").alias("_n_copies"))
    )
    mismatch_conditions = {
        name: (F.min(named(name)) != F.max(named(name)))
        | count(named(name)).between(1, count("*") - 1)
        for name in df.columns
        if name != key
    }
    return versions.groupBy(key).agg(
        F.sum("_n_copies").alias("n_rows"),
        count("*").alias("n_versions"),
        concat_matching_names(mismatch_conditions).alias("differing_columns"),
    )
