"""Exact deduplication against a persistent index of all texts seen so far."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    max_by,
    monotonically_increasing_id,
)

from holdfast.concurrency import get_parallelism
from holdfast.functions.text import to_sql_literal
from holdfast.llm.documents import doc_id, filter_kept_documents, text_digest
from holdfast.sources.files import list_folder, make_folder, qualify_path
from holdfast.sources.scratch import materialize


class DigestIndex:
    """Persistent index that maps the SHA-256 digest of each text to the ID of the retained document.

    The files are bucketed and sorted by digest, so the sort-merge join with an incoming batch shuffles only the
    batch's digests, regardless of index size. ``n_buckets`` is fixed when the folder is first used, so choose it for
    the expected final size of the index. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int | None = None
    ) -> None:
        matches = [
            match
            for name in list_folder(spark, folder)
            if (match := re.fullmatch(r"(\d+)-buckets", name))
        ]
        self.n_buckets = (
            int(matches[0][1]) if matches else n_buckets or get_parallelism(spark)
        )
        self._spark = spark
        self._table = f"digest_index_{uuid.uuid4().hex}"
        location = f"{qualify_path(spark, folder)}/{self.n_buckets}-buckets"
        make_folder(spark, location)
        spark.sql(
            f"CREATE TABLE {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION {to_sql_literal(location)}"
        )

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *exc_info: object) -> None:
        """Drop the external table from the catalog, leaving its data files in place."""
        self._spark.sql(f"DROP TABLE {self._table}")

    def entries(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of every indexed text."""
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return df.hint("merge").join(self.entries(), "digest", "left_anti")

    def add(self, documents: DataFrame) -> DataFrame:
        """Index a batch's new texts and return doc_id, digest, keep_id, group_size and kept for each input row.

        Texts are compared byte for byte, with null treated as empty. If a text is already indexed, the document from
        the earlier batch is retained. Otherwise the row with the largest ID is retained (nulls sort lowest), with
        only one kept among duplicate rows. ``group_size`` counts rows in this batch only. The operation is
        idempotent, so an interrupted job can safely be rerun. Extra columns are ignored, and an empty batch returns
        an empty result.
        """
        hashed = materialize(
            documents.select(
                doc_id(), text_digest(), monotonically_increasing_id().alias("row_no")
            )
        )
        groups = materialize(
            hashed.groupBy("digest").agg(
                F.max("doc_id").alias("best_id"),
                coalesce(max_by("row_no", "doc_id"), F.max("row_no")).alias("best_row"),
                count("*").alias("group_size"),
            )
        )
        new_entries = self.unseen(groups.select("digest", "best_id"))
        new_entries.repartition(self.n_buckets, "digest").write.insertInto(self._table)

        # Materialize both join sides so AQE can split partitions skewed by heavily duplicated texts.
        resolved = materialize(groups.hint("merge").join(self.entries(), "digest"))
        kept = (col("row_no") == col("best_row")) & equal_null("doc_id", "keep_id")
        return hashed.join(resolved, "digest").select(
            "doc_id", "digest", "keep_id", "group_size", kept.alias("kept")
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Index the batch with ``add`` and return the retained documents with all their columns."""
        return filter_kept_documents(documents, self.add(documents))
