"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, asc_nulls_last, col, get, inline, lit, struct

from holdfast.llm.token_files import read_token_files, with_checksums, write_token_files
from holdfast.llm.toxicity import ClassifierChain, fit_chain
from holdfast.operators.ordering import rank_within
from holdfast.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

# Session config key for the token output directory, which should be new. Defaults to shared scratch storage.
TOKEN_FOLDER_OPTION = "spark.holdfast.tokenFolder"

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
OUTPUT_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def assign_source_weights(documents: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = rank_within(
        documents.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weight = get(lit(list(SOURCE_WEIGHTS)), (col("rank_no") - 1) % len(SOURCE_WEIGHTS))
    return ranked.select("source", weight.alias("weight"))


def build_url_rules(spark: SparkSession) -> DataFrame:
    """Return ``URL_RULES`` as a DataFrame."""
    rules = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    return (
        spark.range(0, 1, numPartitions=1)
        .select(inline(rules))
        .toDF("host", "path", "verdict")
    )


def fit_toxicity_chain(documents: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit a classifier chain that predicts ``junk`` and then ``toxic``, using labels (doc_id, quality, toxic)."""
    targets = labels.select("doc_id", (1 - col("quality")).alias("junk"), "toxic")
    return fit_chain(documents, targets, ["junk", "toxic"])


def export_tokens(documents: DataFrame) -> DataFrame:
    """Write the token files, then read them back and return each document's position and checksum."""
    spark = documents.sparkSession
    output_dir = spark.conf.get(TOKEN_FOLDER_OPTION, None) or scratch_folder(
        spark, "tokens"
    )
    write_token_files(documents, output_dir, OUTPUT_TOKENIZER, END_ID)
    log.info("the token files are in %s", output_dir)
    return with_checksums(read_token_files(spark, output_dir))
