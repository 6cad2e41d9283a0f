"""Running Arrow functions in tasks, and keeping a job's intermediate tables in the shared folder."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from holdfast.concurrency import get_parallelism
from holdfast.llm.arrays import slices_by_size
from holdfast.sources.files import OwnFolder, write_bytes
from holdfast.sources.scratch import scratch_folder

SLICE_BYTES = 512 * 1024
_MIN_TASK_ROWS = 5_000

Columns = Sequence[object]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors where it is not installed. A zipped one was sent with the job."""
    context = spark.sparkContext
    package = Path(__file__).resolve().parents[1]
    if context in _shipped_contexts or not package.is_dir():
        return
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_folder(spark, 'code')}.zip"
    write_bytes(spark, path, packed.getvalue())
    context.addPyFile(path)
    _shipped_contexts.add(context)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Give ``function`` each partition's batches. It yields the result in parts, as one array for each column."""
    _ship_library(rows.sparkSession)
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=fields)

    run.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(run, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that hold about ``size`` bytes in the text column. This bounds working memory."""
    for batch in batches:
        for part in slices_by_size(batch[column], size):
            yield batch[part]


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], object], result: str
) -> Callable[..., Column]:
    """A column function that applies ``function`` to slices of a text column. It gives one value for each text."""
    _ship_library(spark)
    kind = to_arrow_type(DataType.fromDDL(result))

    def run(texts: pa.Array) -> pa.Array:
        parts = [
            pa.array(function(texts[part]), kind)
            for part in slices_by_size(texts, SLICE_BYTES)
        ]
        return pa.chunked_array(parts, kind).combine_chunks()

    run.__name__ = function.__name__
    return arrow_udf(run, result)


class Workspace:
    """Intermediate tables of one job, removed when the ``with`` block ends.

    A stored table survives lost executors and has a measured size, from which Spark decides whether to broadcast it.
    A larger one enters a join through a plain shuffle, so adaptive execution can split the join's hot keys.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = OwnFolder(spark, scratch_folder(spark, purpose))
        self._numbers = count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame, made_from: int | None = None) -> DataFrame:
        """Compute the rows once, and read them back.

        ``made_from`` is the number of rows that the plan's last step reads. If they are few, few files are written.
        """
        if made_from is not None and made_from < _MIN_TASK_ROWS * get_parallelism(
            self._spark
        ):
            rows = rows.coalesce(1 + made_from // _MIN_TASK_ROWS)
        path = f"{self._folder.path}/{next(self._numbers)}"
        rows.write.option("parquet.block.size", 16 * 1024 * 1024).parquet(
            path, compression="zstd"
        )
        return self._spark.read.schema(rows.schema).parquet(path)

    def release_shuffles(self) -> None:
        """Free the disk that finished steps shuffled to. Spark does so once their plans are garbage collected."""
        self._spark._jvm.System.gc()
