"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import qualify_path


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Checkpoints go there too, even if it was named late.

    Where that is unset, a local session gets a temporary folder. A cluster gets an error instead,
    because its machines would not see each other's temporary files.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    active_dir = sc.getCheckpointDir()
    if not checkpoint_dir and active_dir:
        return active_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
    if not active_dir or posixpath.dirname(active_dir) != qualify_path(
        spark, checkpoint_dir
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/holdfast-{purpose}-{uuid.uuid4().hex}"


def is_scratch(path: str, purpose: str) -> bool:
    """Return whether the path is inside a ``scratch_folder`` for ``purpose``, under any checkpoint directory."""
    return (
        re.search(rf"/holdfast-{re.escape(purpose)}-[0-9a-f]{{32}}/", path) is not None
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory to avoid recomputation in plans that reuse it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
