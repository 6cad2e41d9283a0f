"""Small test corpora. All words, pages and URLs are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENT_SCHEMA = "doc_id long, text string"
PAGE_SCHEMA = "page_id long, url string, html string"

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CLASHING_NAMES = (
    "row digest kept keep_id row_no size draw copies rate target weight leaks scores toxic node bucket spans bytes "
    "start host path rule verdict payload archive shard offset ids n_tokens rank_no _salt a.b"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wö xa yi zü".split()


def words(seed: object, n: int) -> list[str]:
    """Generate `n` pseudorandom words. Different seeds are unlikely to produce the same sequence."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCUMENT_SCHEMA,
    n_parts: int = 3,
) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(n_parts)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *[lit(f"own {name}").alias(name) for name in CLASHING_NAMES]
    )


def without_clashing_columns(rows: DataFrame) -> list[tuple]:
    """Assert that the added clashing columns are unchanged and return the collected rows without them."""
    n = len(CLASHING_NAMES)
    assert rows.columns[-n:] == CLASHING_NAMES
    collected = rows.collect()
    assert all(
        list(row[-n:]) == [f"own {name}" for name in CLASHING_NAMES]
        for row in collected
    )
    return [row[:-n] for row in collected]


def edge_case_documents(first_id: int = 9_000) -> list[tuple]:
    """Return documents covering null, empty, blank and very long text, null and duplicate IDs, and duplicate rows."""
    duplicate_row = (first_id + 5, generate_text("repeated", 60))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n "),
        (first_id + 3, generate_text("very long", 45_000)),
        (
            first_id + 4,
            "Ünï\u0301code\u00a0 ΣΊΣΥΦΟΣ İ 漢字 🙂\x00 <|endoftext|> it's 12,345!!  \n",
        ),
        duplicate_row,
        duplicate_row,
        (first_id + 6, generate_text("shared id", 40)),
        (first_id + 6, generate_text("same id again", 40)),
        (None, generate_text("no id", 40)),
        (None, generate_text("no id twice", 50)),
        (None, generate_text("no id twice", 50)),
        (None, None),
    ]


def executed_plan(rows: DataFrame) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
