"""Parse and validate branch CSV exports, each with its own header, from ``(file_name, csv_text)`` rows or lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)

from holdfast.functions.csv import csv_fields, csv_header, csv_lines
from holdfast.functions.text import empty_as_null, snake_case
from holdfast.operators.joins import LookupTable
from holdfast.schemas import SUBSCRIBER_COLUMNS
from holdfast.sources.scratch import materialize

LINES_PER_BLOCK = 2_000


def _normalize_column_name(name: Column) -> Column:
    """Lowercase a column name and remove its spaces and underscores."""
    return lower(translate(name, " _", ""))


def _split_into_blocks(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split data lines into blocks, at least one per file, each with its file's header layout.

    Blocks are repartitioned before parsing so that one large file does not cause a straggler task.
    """
    lines_df = files.select(
        "file_name", csv_lines(coalesce("csv_text", lit(""))).alias("all_lines")
    )
    block_starts = sequence(
        lit(2), greatest(size("all_lines"), lit(2)), lit(LINES_PER_BLOCK)
    )
    line_blocks = transform(
        block_starts, lambda start: F.slice("all_lines", start, LINES_PER_BLOCK)
    )
    blocks_df = lines_df.select(
        "file_name", get("all_lines", 0).alias("header"), line_blocks.alias("blocks")
    ).select(
        "file_name", "header", posexplode_outer("blocks").alias("block_no", "lines")
    )
    return _with_header_layout(blocks_df.repartition("file_name", "block_no"), columns)


def _with_header_layout(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``header`` with ``n_columns`` and ``positions`` (each column's first header index, or -1 if missing)."""
    header_fields = coalesce(csv_fields(col("header")), array().cast("array<string>"))
    expected_keys = transform(lit(list(columns)), _normalize_column_name)
    layout = {
        "n_columns": size("keys"),
        "positions": transform(
            expected_keys, lambda key: array_position("keys", key).cast("int") - 1
        ),
    }
    return (
        df.withColumn("keys", transform(header_fields, _normalize_column_name))
        .withColumns(layout)
        .drop("header", "keys")
    )


def _is_malformed(fields: Column) -> Column:
    return ~array_size(fields).eqNullSafe(col("n_columns"))


def parse_exports(
    files: DataFrame, columns: Sequence[str] = SUBSCRIBER_COLUMNS
) -> DataFrame:
    """Parse each data line into ``file_name``, ``columns`` as strings, ``malformed_line`` and ``verdict``.

    A line is "malformed" if it or its header has invalid quoting, or if their field counts differ. Its raw text
    is then kept in ``malformed_line`` and its columns are null. All other lines are "accepted".
    """
    return _parse(
        _split_into_blocks(files, columns).withColumn("line", explode("lines")), columns
    )


def parse_export_lines(
    lines: DataFrame, columns: Sequence[str] = SUBSCRIBER_COLUMNS
) -> DataFrame:
    """Parse ``(file_name, place, line)`` rows like ``parse_exports``, with no limit on file size."""
    lines = materialize(lines.filter(col("line") != ""))
    first_line = F.min(struct("place", "line"))
    headers = lines.groupBy("file_name").agg(
        first_line["place"].alias("header_place"), first_line["line"].alias("header")
    )
    lines_with_layout = LookupTable(
        _with_header_layout(headers, columns), ["file_name"]
    ).join(lines)
    return _parse(
        lines_with_layout.filter(col("place") != col("header_place")), columns
    )


def _parse(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields_df = lines.withColumn("fields", csv_fields(col("line")))
    is_malformed = _is_malformed(col("fields"))
    validated_df = fields_df.select(
        "file_name",
        "positions",
        when(~is_malformed, col("fields")).alias("fields"),
        when(is_malformed, col("line")).alias("malformed_line"),
        when(is_malformed, "malformed").otherwise("accepted").alias("verdict"),
    )
    return (
        validated_df.withColumns(
            {
                name: get("fields", get("positions", index))
                for index, name in enumerate(columns)
            }
        )
        .withColumns({name: empty_as_null(name) for name in columns})
        .select("file_name", *columns, "malformed_line", "verdict")
    )


def validate_exports(
    files: DataFrame, columns: Sequence[str] = SUBSCRIBER_COLUMNS
) -> DataFrame:
    """Validate headers and data lines against the raw schema, returning one summary row per file."""
    malformed_lines = F.filter("lines", lambda line: _is_malformed(csv_fields(line)))
    n_matched = size(array_remove("positions", -1))
    file_stats = (
        _split_into_blocks(files, columns)
        .groupBy("file_name", "n_columns", n_matched.alias("n_matched"))
        .agg(
            F.sum(size("lines")).alias("n_records"),
            F.sum(size(malformed_lines)).alias("n_malformed"),
        )
    )
    n_missing = len(columns) - col("n_matched")
    n_surplus = col("n_columns") - col("n_matched")
    return file_stats.select(
        "file_name",
        "n_columns",
        "n_records",
        "n_malformed",
        n_missing.alias("n_missing_columns"),
        n_surplus.alias("n_surplus_columns"),
        (col("n_malformed") + n_missing + n_surplus == 0).alias("conforms"),
    )


def normalised_headers(files: DataFrame) -> DataFrame:
    """Return the snake_case name of each header field, flagging name collisions within a file."""
    fields = files.select("file_name", csv_header("csv_text").alias("header")).select(
        "file_name", posexplode(csv_fields(col("header"))).alias("index", "raw_name")
    )
    names = fields.select(
        "file_name",
        (col("index") + 1).alias("column_no"),
        "raw_name",
        snake_case(col("raw_name")).alias("column_name"),
    )
    return names.withColumn(
        "collides", count("*").over(Window.partitionBy("file_name", "column_name")) > 1
    )
