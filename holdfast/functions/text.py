"""String helpers for SQL quoting, blank values, case-insensitive matching and column names."""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lower, regexp_replace, when

# A camelCase word starts at an uppercase letter that follows a lowercase letter or digit, or at a non-leading
# uppercase letter followed by a lowercase one. Both patterns behave the same in Python and Java.
_WORD_START_PATTERN = r"(?<=[a-z0-9])(?=[A-Z])|(?<!\A)(?=[A-Z][a-z])"
_SEPARATOR_PATTERN = r"[ _]+"


def sql_name(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Quote a string as a Spark SQL literal, escaping every character that could be parsed as syntax."""
    return (
        "'"
        + re.sub(
            r"[^A-Za-z0-9 ()+,./:-]", lambda match: f"\\U{ord(match[0]):08x}", text
        )
        + "'"
    )


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return expr(sql_name(name))


def is_blank(name: str) -> Column:
    """Check whether the string is empty or only ASCII whitespace. Return null for null input."""
    # Blank strings sort before "!", so the comparison short-circuits the regex for nearly every value.
    return expr(rf"{sql_name(name)} < '!' AND {sql_name(name)} RLIKE r'\A\s*+\z'")


def empty_as_null(name: str) -> Column:
    """Replace empty strings with null."""
    return expr(f"CASE WHEN {sql_name(name)} <> '' THEN {sql_name(name)} END")


def equals_ignore_case(name: str, word: str) -> Column:
    """Compare a column to a short ASCII word case-insensitively, without trimming. Return null for null input."""
    case_variants = [
        to_sql_literal("".join(letters))
        for letters in product(*zip(word.lower(), word.upper()))
    ]
    return expr(f"{sql_name(name)} IN ({', '.join(case_variants)})")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in input order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def snake_case_name(name: str) -> str:
    """Convert a column name to snake_case, e.g. ``customerID`` to ``customer_id``."""
    return re.sub(
        _SEPARATOR_PATTERN, "_", re.sub(_WORD_START_PATTERN, "_", name.strip())
    ).lower()


def snake_case(name: Column) -> Column:
    """Apply the ``snake_case_name`` conversion to column values, such as the headers of input files."""
    stripped = regexp_replace(name, r"(?U)\A\s++|\s++\z", "")
    return lower(
        regexp_replace(
            regexp_replace(stripped, _WORD_START_PATTERN, "_"), _SEPARATOR_PATTERN, "_"
        )
    )
