"""Strict parsing of CSV text stored in a column.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. These expressions are
used instead because each input file has its own header and malformed lines must be detected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

# Possessive quantifiers keep matching linear in time and constant in stack depth, regardless of field length.
_FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def csv_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF, dropping empty lines."""
    return array_remove(split(text, r"\r?\n"), "")


def csv_header(text: Column | str) -> Column:
    """Extract the first non-empty line without splitting the whole text. Return null if there is none."""
    return nullif(
        regexp_extract(text, r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1), lit("")
    )


def csv_fields(line: Column) -> Column:
    """Parse a line into unquoted fields, returning null if its quoting is malformed.

    A field may be wrapped in double quotes, with inner quotes escaped by doubling. Any other quote is invalid.
    """
    # A line cannot contain a newline, so it is a safe placeholder for the commas that delimit fields.
    delimited = regexp_replace(concat(lit(","), line), "," + _FIELD_PATTERN, "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), split(unquoted, "\n")
    )
