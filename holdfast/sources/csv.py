"""Read and write CSV files with a header, preserving values across a round trip.

By default, Spark trims whitespace, escapes with backslashes and ends a record at any line break. This
dialect follows RFC 4180 instead. The only lossy case is that empty strings are read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)
from pyspark.sql.types import DoubleType, NumericType, StructType

from holdfast.functions.text import snake_case_name
from holdfast.schemas import SOURCE, build_schema

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Fail if a header does not match the schema, instead of loading values into the wrong columns.
    "enforceSchema": "false",
}

# Multiline CSV is not splittable, so cap the file size to limit the input of each read task.
RECORDS_PER_FILE = 500_000
# Gzip is widely supported by CSV readers and costs no parallelism here, as the files are already unsplittable.
_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write the DataFrame to a new directory as gzip-compressed CSV files."""
    df.write.options(
        **_DIALECT, **_COMPRESSION, maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(output_dir)


def read_options(line_breaks: bool) -> dict[str, object]:
    """Return fail-fast reader options. ``line_breaks`` allows multiline values but makes files unsplittable."""
    return {**_DIALECT, "multiLine": line_breaks, "mode": "FAILFAST"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files with the given schema, or as string columns named by the header; see ``read_options``.

    Types are never inferred: inference needs an extra scan, and one bad value can change a column's type.
    """
    return spark.read.options(**read_options(line_breaks)).csv(path, schema=schema)


def read_source_csv(
    spark: SparkSession, path: str, *, line_breaks: bool = False
) -> DataFrame:
    """Read a source export with its original column names, parsing the numeric ``SOURCE`` columns as doubles.

    A malformed record or unparseable number fails the read, to prevent silent data loss in Bronze.
    """
    numeric_cols = {
        field.name for field in SOURCE if isinstance(field.dataType, NumericType)
    }
    header = read_csv(spark, path, line_breaks=line_breaks).columns
    schema = build_schema(
        header,
        **{
            name: DoubleType()
            for name in header
            if snake_case_name(name) in numeric_cols
        },
    )
    return read_csv(spark, path, schema, line_breaks)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read export files with differing headers as text: ``file_name``, a ``place`` sort key and ``line``."""
    line_position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("line_no")
    )
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        line_position.alias("place"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
