"""Tests that deduplication matches ``distinct`` and shuffles only candidate duplicates."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from holdfast.operators.cleaning import clean
from holdfast.operators.duplicates import distinct_rows
from holdfast.schemas import RAW
from holdfast.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.rows import NAN, raw_row, table


@pytest.mark.parametrize("screen_by", [(), ["key"]])
@pytest.mark.parametrize("broadcast_limit", ["10MB", -1])
def test_prefiltered_deduplication_matches_distinct(
    spark, configure, screen_by, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    duplicate_rows = [("a", 1.0), (None, None), (None, NAN)]
    unique_rows = [("a", 2.0), ("a", None), (None, 1.0), ("b", 1.0)]
    df = table(
        spark,
        [*duplicate_rows * 3, *unique_rows, ("zero", 0.0), ("zero", -0.0)],
        "key string, value double",
    )
    assert_same_rows(
        distinct_rows(df.repartition(4), screen_by),
        [*duplicate_rows, *unique_rows, ("zero", 0.0)],
    )


@pytest.mark.parametrize("n_copies", [1, 50])
def test_clean_does_not_shuffle_unique_rows(spark, n_copies):
    records = [raw_row(customer_id=str(i)) for i in range(200)] + [
        raw_row(customer_id="copied")
    ] * n_copies
    raw_df = materialize(table(spark, records, RAW).repartition(5))

    def collect_partition_ids(df) -> list:
        return [
            row
            for row in df.select("customer_id", spark_partition_id()).collect()
            if row[0] != "copied"
        ]

    silver_df = clean(raw_df)
    assert silver_df.count() == 201
    assert_same_rows(collect_partition_ids(silver_df), collect_partition_ids(raw_df))
