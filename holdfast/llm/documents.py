"""Column expressions and filtering helpers for document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    length,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    unhex,
)

from holdfast.operators.joins import LookupTable
from holdfast.operators.ordering import top_n_per_group


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def text_digest() -> Column:
    """Return the text's 32-byte SHA-256 digest, used as the join key for results because ids may not be unique."""
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def byte_chunks(column: str, stride: int, overlap: int) -> Column:
    """Split a binary column into an array of chunks that start ``stride`` bytes apart and share ``overlap`` bytes."""
    max_idx = greatest(ceil((length(column) - overlap) / stride) - 1, lit(0)).cast(
        "int"
    )
    return transform(
        sequence(lit(0), max_idx),
        lambda i: substring(column, i * stride + 1, stride + overlap),
    )


def pack_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack each row into a ``row`` struct alongside ``columns``, avoiding name collisions with the input columns."""
    return df.select(struct("*").alias("row"), *columns)


def unpack_rows(df: DataFrame) -> DataFrame:
    """Expand the ``row`` struct into top-level columns. Inverse of ``pack_rows``."""
    return df.select("row.*")


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked as kept in ``decisions`` (doc_id, digest, kept; one row per document).

    Filtering by id avoids shuffling the text when few ids are dropped. If kept and dropped rows share an id, they are
    matched on the text digest too. Rows that share both are deduplicated, with the other columns as a tiebreaker.
    """
    dropped_ids = LookupTable(
        decisions.filter(~col("kept")).select("doc_id").distinct(), ["doc_id"]
    )
    unaffected_df = unpack_rows(
        dropped_ids.join(pack_rows(documents, doc_id()), "left_anti")
    )
    join_keys = ["doc_id", "digest"]
    ambiguous_keys = LookupTable(
        dropped_ids.join(decisions.filter("kept").select(join_keys), "left_semi"),
        join_keys,
    )
    if ambiguous_keys.rows.isEmpty():
        return unaffected_df
    candidates_df = ambiguous_keys.join(
        pack_rows(documents, doc_id(), text_digest()), "left_semi"
    )
    return unaffected_df.union(
        unpack_rows(top_n_per_group(candidates_df, join_keys, [to_json("row")], 1))
    )
