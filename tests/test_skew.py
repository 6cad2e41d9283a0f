"""Test that skew-aware operators match plain Spark results and balance rows across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from holdfast.operators.joins import LookupTable, with_group_total
from holdfast.operators.ordering import rank_within, running_totals, top_n_per_group
from holdfast.operators.skew import repartition_deterministically, detect_hot_keys
from holdfast.operators.validation import validate_rows
from holdfast.queries import association, audits, campaigns, evaluation, splits, zones
from holdfast.sources.tables import read_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import collect_column, table

N_ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Return skewed data: 50% of rows have the key "hot", 10% a null key, and the rest one of 2,501 other keys."""
    key = when(col("id") % 2 == 0, "hot").when(
        col("id") % 10 != 1, (col("id") % 2_501).cast("string")
    )
    return spark.range(N_ROWS).select(
        key.alias("key"), xxhash64("id").alias("value"), (col("id") % 7).alias("n")
    )


@pytest.fixture
def entries(spark):
    records = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("unused", 4),
        *((str(i), i) for i in range(500)),
    ]
    return table(spark, records, "key string, entry int")


@pytest.fixture
def fixed_partitions(configure):
    """Disable AQE partition coalescing and automatic broadcast joins, which would hide skew in small test data."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def _max_partition_fraction(df) -> float:
    partition_ids = collect_column(
        df.select("*", spark_partition_id().alias("partition")), "partition"
    )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_detect_hot_keys_flags_only_hot_keys(rows):
    key_stats = detect_hot_keys(rows, ["key"])
    assert (
        key_stats.n_rows,
        set(collect_column(rows.filter(key_stats.is_hot), "key")),
    ) == (N_ROWS, {"hot", None})


def test_repartition_distributes_duplicate_rows(spark):
    skewed_df = spark.range(N_ROWS, numPartitions=64).select(
        greatest(col("id"), lit(N_ROWS - 100)).alias("value")
    )
    assert_same_rows(repartition_deterministically(skewed_df), skewed_df)
    assert _max_partition_fraction(repartition_deterministically(skewed_df)) < 0.4


def test_repartition_with_few_duplicates_is_stable_and_shuffles_once(spark, capsys):
    def collect_assignments(df) -> list:
        return [
            row
            for row in repartition_deterministically(df)
            .select("value", spark_partition_id())
            .collect()
            if row.value >= 0
        ]

    tripled_df = spark.range(N_ROWS).select((col("id") % (N_ROWS // 3)).alias("value"))
    assert_same_rows(
        collect_assignments(tripled_df),
        collect_assignments(tripled_df.union(spark.range(1_500).select(lit(-1)))),
    )
    repartition_deterministically(tripled_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark, configure):
    df = spark.range(400_000).select(greatest("id", lit(299)).alias("key"))
    assert df.filter(detect_hot_keys(df, ["key"]).is_hot).count() == 0
    configure("spark.sql.shuffle.partitions", 2_000)
    assert df.filter(detect_hot_keys(df, ["key"]).is_hot).count() == 300


def test_repartition_is_independent_of_parallelism_and_input_partitioning(
    spark, monkeypatch
):
    def collect_assignments(n_cores: int) -> list:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        df = spark.range(0, N_ROWS, numPartitions=n_cores).select(
            greatest("id", lit(10_000)).alias("value")
        )
        return (
            repartition_deterministically(df)
            .select("value", spark_partition_id())
            .collect()
        )

    assert_same_rows(collect_assignments(2), collect_assignments(5))


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_match_window_sums(rows, fixed_partitions, by):
    window = Window.partitionBy(*by)
    expected = rows.select(
        "*", F.sum("n").over(window.orderBy(desc("value"))), F.sum("n").over(window)
    )
    totals_df = running_totals(rows, by, [desc("value")], ["n"])
    assert_same_rows(totals_df, expected)
    assert _max_partition_fraction(totals_df) < 0.4


def test_rank_within_and_top_n_match_row_number(rows):
    expected = rows.withColumn(
        "rank_no", row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert_same_rows(rank_within(rows, ["key"], ["value"]), expected)
    for top_n in (3, 1_000, 2_000):
        assert_same_rows(
            top_n_per_group(rows, ["key"], ["value"], top_n),
            expected.filter(col("rank_no") <= top_n),
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_bytes", [0, 2**20])
def test_small_and_large_lookups_match_null_safe_join(rows, entries, how, max_bytes):
    lookup = LookupTable(entries, ["key"], max_bytes)
    assert lookup.is_small == (max_bytes > 0)
    expected = rows.join(entries, rows.key.eqNullSafe(entries.key), how)
    assert_same_rows(
        lookup.join(rows, how),
        expected.select(rows.key, *[c for c in expected.columns if c != "key"]),
    )


def test_large_lookup_join_mitigates_hot_key_skew(rows, entries, fixed_partitions):
    assert _max_partition_fraction(rows.join(entries, "key")) > 0.75
    assert _max_partition_fraction(LookupTable(entries, ["key"]).join(rows)) < 0.3


def test_lookup_size_accounts_for_string_length(spark):
    assert not LookupTable(
        table(spark, [("x" * 5_000,)], "key string"), ["key"], max_bytes=1_000
    ).is_small


@pytest.mark.parametrize("by", [["key"], []])
def test_group_totals_match_window_sums(rows, by):
    expected = rows.select("*", F.sum("n").over(Window.partitionBy(*by)))
    assert_same_rows(with_group_total(rows, by, "n", "total"), expected)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            association.contingency_with_churn,
            association.CONTINGENCY_WITH_CHURN_SQL,
            id="contingency",
        ),
        pytest.param(
            association.cramers_v_with_churn,
            association.CRAMERS_V_WITH_CHURN_SQL,
            id="association",
        ),
        pytest.param(
            evaluation.missed_churner_profile,
            evaluation.MISSED_CHURNER_PROFILE_SQL,
            id="misses",
        ),
        pytest.param(zones.silver_upsert, zones.SILVER_UPSERT_SQL, id="upsert"),
        pytest.param(
            splits.split_rows_by_id_lists, splits.SPLIT_ROWS_BY_ID_LISTS_SQL, id="lists"
        ),
        pytest.param(
            audits.duplicate_customer_ids,
            audits.DUPLICATE_CUSTOMER_IDS_SQL,
            id="duplicates",
        ),
        pytest.param(
            campaigns.segment_rate_scores,
            campaigns.SEGMENT_RATE_SCORES_SQL,
            id="segments",
        ),
    ],
)
def test_lookup_queries_match_sql_with_broadcast_disabled(
    spark, odd_tables, fixed_partitions, query, statement
):
    assert_matches_sql(query(spark, str(odd_tables)), statement, odd_tables)


def test_validation_is_unchanged_when_allowed_values_exceed_inline_limit(
    spark, odd_tables
):
    raw_df, allowed_df = read_tables(
        spark, str(odd_tables), "bronze_subscribers", "allowed_values"
    ).values()
    assert_same_rows(
        validate_rows(raw_df, allowed_df, max_inline=5),
        validate_rows(raw_df, allowed_df),
    )
