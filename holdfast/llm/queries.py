"""Predefined corpus queries over the documents, pages, benchmark and labels tables. Each takes ``(spark, data_dir)``.

Files and indexes are written to new directories under ``spark.checkpoint.dir``. Queries that can be expressed in SQL
have an equivalent DuckDB statement, which the tests use as a reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, sha2, size

from holdfast.llm import recipe, warc
from holdfast.llm.decontamination import contamination_report
from holdfast.llm.exact_dedup import DigestIndex
from holdfast.llm.jaccard_join import cluster_near_duplicates
from holdfast.llm.mixing import mix_report
from holdfast.llm.suffix_dedup import find_repeated_passages
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.url_filter import evaluate_urls
from holdfast.sources.scratch import scratch_folder
from holdfast.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold a benchmark item, with up to a tenth of its characters changed."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a same-size corpus, with round-robin source weights of 5, 2 and 1."""
    documents = read_table(spark, data_dir, "documents")
    return mix_report(documents, recipe.assign_source_weights(documents))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and report which document is retained for each text."""
    with DigestIndex(spark, scratch_folder(spark, "digests")) as index:
        decisions = index.add(read_table(spark, data_dir, "documents"))
    return decisions.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       row_number() OVER (equal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a classifier chain trained on the labelled documents."""
    documents = read_table(spark, data_dir, "documents")
    return recipe.fit_toxicity_chain(
        documents, read_table(spark, data_dir, "labels")
    ).score(documents)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), recipe.COUNTING_TOKENIZER
    )
    over_limit = (col("n_tokens") > recipe.CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 200-byte substring that is duplicated in the corpus."""
    return find_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token stream as ORC, then read it back and return each document's position and token ID checksum."""
    return recipe.export_tokens(read_table(spark, data_dir, "documents"))


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, deduplicate the archives, and read back each page's record."""
    folder = scratch_folder(spark, "warc")
    crawl = warc.write_archives(read_table(spark, data_dir, "pages"), f"{folder}/crawl")
    warc.deduplicate_archives(crawl, f"{folder}/deduplicated")
    return warc.resolve_revisits(
        warc.read_headers(spark, f"{folder}/deduplicated")
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    return evaluate_urls(
        read_table(spark, data_dir, "pages"), recipe.build_url_rules(spark)
    )


URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), addresses AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""
