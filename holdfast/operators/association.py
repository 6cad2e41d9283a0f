"""Association measures: Pearson's r for numeric columns and Cramer's V for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from holdfast.functions.numbers import clamp, finite_or_null, number_array, ratio
from holdfast.operators.joins import LookupTable
from holdfast.operators.ordering import top_n_per_group
from holdfast.operators.reshape import aggregate_by_category, create_small_table
from holdfast.schemas import TEXT_CATEGORICAL_COLUMNS
from holdfast.sources.scratch import materialize

Pair = tuple[str, str]

# Numeric and categorical columns compared with churn in the exploratory analysis.
CORRELATED_COLUMNS = (
    "tenure",
    "monthly_charges",
    "total_charges",
    "senior_citizen",
    "churn",
)
CANDIDATE_CATEGORICAL_COLUMNS = (
    "partner",
    "dependents",
    "gender",
    "internet_service",
    "online_security",
    "tech_support",
    "contract",
    "paperless_billing",
    "payment_method",
)

WEAK_ASSOCIATION_THRESHOLD = 0.05
REDUNDANCY_THRESHOLD = 0.5
_RANKING_DECIMALS = 9


def _explode_column_pairs(
    df: DataFrame, pairs: Sequence[Pair], *keep: str
) -> DataFrame:
    """Return one row per input row and column pair, with the ``pair`` index and its values ``a`` and ``b``."""
    columns = [name for name in df.columns if name not in keep]
    left_indices, right_indices = (
        number_array([columns.index(pair[side]) for pair in pairs], "int")
        for side in (0, 1)
    )
    packed_df = df.select(*keep, array(*columns).alias("values"))
    exploded_df = packed_df.withColumn(
        "pair", explode(sequence(lit(0), lit(len(pairs) - 1)))
    )
    values = col("values")
    pair_index = col("pair")
    return exploded_df.select(
        "pair",
        values[left_indices[pair_index]].alias("a"),
        values[right_indices[pair_index]].alias("b"),
        *keep,
    )


def _name_pairs(
    pair_stats: DataFrame, pair_names: Sequence[tuple[int, str, str]], count_column: str
) -> DataFrame:
    """Replace pair indices with column names, given at most one row per pair. Missing pairs get a count of 0."""
    names_df = create_small_table(
        pair_stats.sparkSession,
        pair_names,
        "pair int, column_a string, column_b string",
    )
    return (
        names_df.join(broadcast(pair_stats), "pair", "left")
        .drop("pair")
        .fillna(0, [count_column])
    )


def pearson_correlations(
    df: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Compute the correlation matrix in long format. Each pair uses the rows where both values are finite."""
    pairs = list(combinations_with_replacement(columns, 2))
    pair_values = _explode_column_pairs(
        df.select([finite_or_null(name).alias(name) for name in columns]), pairs
    ).dropna()
    # Detect constant columns with min and max, since variance merged across partitions can have rounding error.
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    r = ratio(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    on_diagonal = col("pair").isin(
        [index for index, (a, b) in enumerate(pairs) if a == b]
    )
    clamped_r = when(on_diagonal, 1.0).otherwise(clamp(r, -1, 1))
    upper_triangle = pair_values.groupBy("pair").agg(
        count("*").alias("n_pairs"), when(both_vary, clamped_r).alias("pearson_r")
    )
    symmetric_pairs = {
        (index, *ordered_pair)
        for index, pair in enumerate(pairs)
        for ordered_pair in (pair, pair[::-1])
    }
    return _name_pairs(upper_triangle, sorted(symmetric_pairs), "n_pairs")


def contingency(
    df: DataFrame, columns: Sequence[str] = CANDIDATE_CATEGORICAL_COLUMNS
) -> DataFrame:
    """Cross-tabulate each column with churn: observed counts, marginals and expected counts under independence."""
    counts = aggregate_by_category(df, columns, count("*").alias("n"), by=["churn"])
    cells = materialize(counts.dropna(subset=["category", "churn"]))
    # Each category's map and each column's window partition hold only one entry per label.
    category_totals = cells.groupBy("column_name", "category").agg(
        F.sum("n").alias("n_category"),
        map_from_entries(collect_list(struct("churn", "n"))).alias("by_label"),
    )
    label_totals = (
        cells.groupBy("column_name", "churn")
        .agg(F.sum("n").alias("n_label"))
        .withColumn("n_total", F.sum("n_label").over(Window.partitionBy("column_name")))
    )
    all_cells = LookupTable(label_totals, ["column_name"]).join(category_totals)
    return all_cells.select(
        "column_name",
        "category",
        "churn",
        zeroifnull(try_element_at("by_label", "churn")).alias("n_observed"),
        "n_category",
        "n_label",
        (col("n_category").cast("double") * col("n_label") / col("n_total")).alias(
            "n_expected"
        ),
    )


def cramers_v(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Compute Cramer's V per column pair, without bias correction, over the rows where both are non-null.

    Rows are pre-aggregated by distinct category combination, so the cost per pair does not grow with
    the number of subscribers. Only non-empty contingency cells are built.
    """
    columns = sorted({name for pair in pairs for name in pair})
    combination_counts = df.groupBy(
        [col(name).cast("string").alias(name) for name in columns]
    ).agg(count("*").alias("_n"))
    pair_values = _explode_column_pairs(combination_counts, pairs, "_n").dropna()
    cells = materialize(
        pair_values.groupBy("pair", "a", "b").agg(F.sum("_n").alias("observed"))
    )

    b_totals = LookupTable(
        cells.groupBy("pair", "b").agg(F.sum("observed").alias("n_b")), ["pair", "b"]
    )
    # One row per column pair, so this is small enough to broadcast.
    pair_sizes = b_totals.rows.groupBy("pair").agg(
        F.sum("n_b").alias("n_subscribers"), count("*").alias("b_values")
    )
    cells_with_totals = b_totals.join(cells).join(broadcast(pair_sizes), "pair")

    # Chi-squared / n is the sum, over the values of a, of sum(observed ** 2 / n_b) / n_a - n_a / n, so empty cells
    # contribute nothing. If a value has the same share of every b, set its term to 0 to avoid rounding error.
    share = col("observed") / col("n_b")
    n_a = F.sum("observed")
    is_independent = (F.min(share) == F.max(share)) & (count("*") == col("b_values"))
    term = when(is_independent, 0.0).otherwise(
        F.sum(col("observed") * share) / n_a - n_a / col("n_subscribers")
    )
    terms = cells_with_totals.groupBy(*pair_sizes.columns, "a").agg(term.alias("term"))

    min_dof = greatest(least(count("*"), col("b_values")) - 1, lit(1))
    v = sqrt(clamp(F.sum("term") / min_dof, 0, 1))
    pair_stats = (
        terms.groupBy(*pair_sizes.columns).agg(v.alias("cramers_v")).drop("b_values")
    )
    return _name_pairs(
        pair_stats,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "n_subscribers",
    )


def association_with_churn(
    subscribers: DataFrame,
    columns: Sequence[str] = CANDIDATE_CATEGORICAL_COLUMNS,
    top: int | None = None,
) -> DataFrame:
    """Rank the columns by Cramer's V with churn, optionally keeping only the ``top`` strongest."""
    associations = cramers_v(subscribers, [(name, "churn") for name in columns]).select(
        col("column_a").alias("column_name"), "n_subscribers", "cramers_v"
    )
    order_by = [
        F.round("cramers_v", _RANKING_DECIMALS).desc_nulls_last(),
        "column_name",
    ]
    return top_n_per_group(associations, [], order_by, top or len(columns))


def redundant_pairs(
    subscribers: DataFrame,
    columns: Sequence[str] = TEXT_CATEGORICAL_COLUMNS,
    threshold: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Return the column pairs whose Cramer's V exceeds ``threshold``."""
    return cramers_v(subscribers, list(combinations(sorted(columns), 2))).filter(
        col("cramers_v") > threshold
    )


def screen_features(
    subscribers: DataFrame, columns: Sequence[str] = TEXT_CATEGORICAL_COLUMNS
) -> DataFrame:
    """Classify each column as "weak" (low association with churn), "redundant" (with a stronger column) or "keep"."""
    pair_stats = cramers_v(
        subscribers, list(combinations([*columns, "churn"], 2))
    ).fillna(0.0, ["cramers_v"])
    pair_structs = [
        struct(col(left).alias("column_name"), col(right).alias("other"))
        for left, right in (("column_a", "column_b"), ("column_b", "column_a"))
    ]
    # From here on there is one row per ordered column pair, so the window partitions are small.
    name = col("column_name")
    other = col("other")
    v = col("cramers_v")
    ordered_pairs = pair_stats.select(inline(array(*pair_structs)), v).withColumns(
        {
            "v_churn": F.max(when(other == "churn", v)).over(Window.partitionBy(name)),
            "other_v_churn": F.max(when(name == "churn", v)).over(
                Window.partitionBy(other)
            ),
        }
    )
    sort_key, other_sort_key = (
        struct(
            (-F.round(strength, _RANKING_DECIMALS)).alias("strength"),
            column.alias("name"),
        )
        for strength, column in (("v_churn", name), ("other_v_churn", other))
    )
    is_redundant = (
        (other != "churn") & (other_sort_key < sort_key) & (v > REDUNDANCY_THRESHOLD)
    )
    screened_df = (
        ordered_pairs.filter(name != "churn")
        .groupBy("column_name", "v_churn")
        .agg(F.min(when(is_redundant, other_sort_key))["name"].alias("redundant_with"))
    )
    verdict = when(col("v_churn") < WEAK_ASSOCIATION_THRESHOLD, "weak").when(
        col("redundant_with").isNotNull(), "redundant"
    )
    return screened_df.withColumn("verdict", verdict.otherwise("keep"))
