"""Corpus pipeline: toxicity filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the documents, labels and benchmark tables.
Every stage except the last preserves the columns of ``docs``, including any extra ones. Null text is treated as
empty, ids may be null or duplicated, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import recipe
from holdfast.llm.decontamination import decontaminate
from holdfast.llm.jaccard_join import drop_near_duplicates
from holdfast.llm.mixing import mix
from holdfast.sources.files import OwnFolder
from holdfast.sources.scratch import scratch_folder
from holdfast.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labelled data. A no-op without toxic labels."""
    chain = recipe.fit_toxicity_chain(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return chain.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Identical rows and empty texts are also deduplicated."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that hold a benchmark item. Empty texts stay, and an empty benchmark drops nothing."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Null counts as a source, and upsampled rows keep their id."""
    return mix(docs, recipe.assign_source_weights(docs))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids as ORC, including duplicates; return doc_id, start, n_tokens and ids_crc32 per row."""
    return recipe.export_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order. Each output is written as Parquet and deleted once the next one has been written."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = OwnFolder(spark, f"{scratch_dir}/{name}")
        stage(spark, docs, sf_dir).write.parquet(output.path)
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(output.path)
        previous_output = output
    return docs
