"""Tests for exact deduplication with the digest index, across batches and sessions."""

import pyarrow.parquet as pq
from pyspark.sql.functions import col, least, lit

from holdfast.llm.documents import text_digest
from holdfast.llm.exact_dedup import DigestIndex
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import table

FIRST_BATCH = [(1, "a"), (3, "a"), (2, "A"), (4, "a "), (5, None), (6, "")]
SECOND_BATCH = [(9, "a"), (7, "b"), (8, "b")]


def test_later_batches_deduplicate_against_index_idempotently(spark, tmp_path):
    with DigestIndex(spark, str(tmp_path), n_buckets=3) as index:
        first = index.add(table(spark, FIRST_BATCH)).drop("digest")
    assert_same_rows(
        first,
        [
            (1, 3, 2, False),
            (3, 3, 2, True),
            (2, 2, 1, True),
            (4, 4, 1, True),
            (5, 6, 2, False),
            (6, 6, 2, True),
        ],
    )
    with DigestIndex(spark.newSession(), str(tmp_path), n_buckets=50) as index:
        assert index.n_buckets == 3
        for _ in range(2):
            second = index.add(table(index.entries().sparkSession, SECOND_BATCH)).drop(
                "digest"
            )
            assert_same_rows(
                second, [(9, 3, 1, False), (7, 8, 2, False), (8, 8, 2, True)]
            )
        assert index.entries().count() == 5


def test_index_is_sorted_and_not_shuffled_in_join(spark, tmp_path):
    documents = spark.range(500).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    with DigestIndex(spark, str(tmp_path), n_buckets=4) as index:
        index.add(documents.filter("doc_id < 400"))
        unseen = index.unseen(documents.select(text_digest()))
        plan = corpora.executed_plan(unseen)
        assert unseen.count() == 100
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    buckets = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("4-buckets/*.parquet")
    ]
    assert len(buckets) == 4 and all(digests == sorted(digests) for digests in buckets)


def test_deduplicates_edge_case_rows_by_text(spark, tmp_path):
    rows = corpora.edge_case_documents()
    with DigestIndex(spark, str(tmp_path)) as index:
        assert index.add(table(spark, [])).count() == 0
        deduplicated = index.deduplicate(
            corpora.with_clashing_columns(table(spark, rows))
        )
    assert_same_rows(
        corpora.without_clashing_columns(deduplicated),
        {row for row in rows if row[1] is not None},
    )


def test_heavily_duplicated_text_uses_skew_join(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    text = least("id", lit(500)).cast("string").alias("text")
    with DigestIndex(spark, str(tmp_path)) as index:
        result = index.add(spark.range(30_000).select(col("id").alias("doc_id"), text))
    assert "skew=true" in corpora.executed_plan(result)
    assert result.filter("kept").count() == 501
