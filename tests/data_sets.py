"""Builders for complete sets of test input tables, either empty or populated with edge cases.

All rows are synthetic, and much of the text is intentionally malformed.
"""

from __future__ import annotations

import random
from pathlib import Path

from holdfast import schemas
from holdfast.queries.sql_fragments import LEGACY_COLUMNS
from holdfast.sources.tables import DECLARED_SCHEMAS
from tests.rows import INF, NAN, update_row, write_parquet

TABLE_SCHEMAS = {
    **DECLARED_SCHEMAS,
    "legacy_subscribers": schemas.build_schema(LEGACY_COLUMNS),
}

TYPICAL_VALUES = {
    **dict.fromkeys((*schemas.TEXT_CATEGORICAL_COLUMNS, "churn"), ("Yes", "No")),
    **dict.fromkeys(schemas.SERVICES, ("Yes", "No", "No internet service")),
    "gender": ("Female", "Male"),
    "multiple_lines": ("Yes", "No", "No phone service"),
    "internet_service": ("DSL", "Fiber optic", "No"),
    "contract": ("Month-to-month", "One year", "Two year"),
    "payment_method": ("Electronic check", "Mailed check", "Credit card (automatic)"),
}
EDGE_CASE_STRINGS = (
    *(
        None,
        "",
        " ",
        "\t",
        "YES",
        "yEs",
        " Yes ",
        "no",
        "null",
        "NULL",
        "NaN",
        "1",
        "true",
        "#note",
        "\\N",
    ),
    *("a,b", '"', '""', 'say "no"', "it's", "back\\slash", "ends\\", '\\"', "a=b"),
    *("two\nlines", "two\r\nlines", "bare\rreturn", "\n", "nul\0", "x" * 5_000),
    *("é", "e\N{COMBINING ACUTE ACCENT}", "\N{BYTE ORDER MARK}mark", "～", "😀"),
)
EDGE_CASE_NUMERIC_STRINGS = (
    *(
        None,
        "",
        " ",
        " 12 ",
        "\t7\n",
        "+3",
        "-4.5",
        "-0",
        ".5",
        "5.",
        "1e2",
        "1E-2",
        "007",
        "1e999",
        "1e",
        "e1",
        ".",
    ),
    *(
        "NaN",
        "Infinity",
        "-inf",
        "N/A",
        "1,204.50",
        "48,5",
        "12d",
        "3f",
        "0x1p3",
        "1_000",
        "1 2",
    ),
    *("١٢", "\N{NO-BREAK SPACE}12"),
    # Large values all have the same sign, since cancellation would make sums depend on the order of addition.
    *("9223372036854775807", "9223372036854775808"),
)
EDGE_CASE_NUMBERS = (
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -3.0,
    0.5,
    -0.5,
    1.5,
    2.5,
    12.0,
    24.0,
    48.0,
    48.01,
    3e9,
    1e-7,
)
EDGE_CASE_SCORES = (
    None,
    NAN,
    INF,
    -0.1,
    1.1,
    0.0,
    -0.0,
    1.0,
    0.5,
    0.4,
    0.35,
    0.3,
    0.25,
    0.2,
    0.29996,
    0.12345,
    1e-7,
)
SUFFIXES = (
    "",
    "-r0",
    "-r1",
    "-r2",
    "-r10",
    "-r01",
    "-r0-r1",
    "-R2",
    "-r",
    "-r1 ",
    "-r1\n",
    "-r١",
)
BASE_IDS = (*(f"{number:04d}-ODD" for number in range(120)), "", " ", "é", "～", "😀")
HOT_ID = "0000-AAAAA"

HEADER = "customerID,gender,SeniorCitizen,tenure,MonthlyCharges,Churn"
EXPORTS = {
    "absent": None,
    "empty": "",
    "blank lines": "\n\r\n\n",
    "header only": HEADER,
    "complete": ",".join(schemas.SUBSCRIBER_COLUMNS) + "\n" + ",".join("x" * 21) + "\n",
    "windows": f"\r\n{HEADER}\r\nA,Male,0,1,2.5,No\r\n\r\nA,Male,0,1,2.5,No\r\n",
    "quoted": f'{HEADER}\n"A,1","say ""no""",""," 3 ","""",\\\n,,,,,\n',
    "wrong lengths": f"{HEADER}\nA,Male\nA,Male,0,1,2,No,more\n \n",
    "broken quoting": f'{HEADER}\nA,Ma"le,0,1,2,No\n"A"x,Male,0,1,2,No\n"A,Male,0,1,2,No\n',
    "broken header": 'customerID,"gender\nA,Male\n',
    "clashing": ' Total Charges ,TOTAL_CHARGES,totalCharges,CRMAccountRef,,"a,b",Été2X\n1,2,3,4,5,6,7\n',
    "one column": 'CHURN\nYes\n""\n \nCHURN\n',
    "stray returns": f"{HEADER}\nA,Ma\rle,0,1,2,No\r\r\nB,Male,0,1,2,No\r",
    "long": HEADER
    + "".join(
        f'\n{number},"{"y" * (number % 50)}",0,1,2,No' for number in range(4_500)
    ),
}


class _RowGenerator:
    """Generates random rows in which about one value in six is an edge case."""

    def __init__(self) -> None:
        self.chance = random.Random(7)

    def pick(self, typical_value, edge_cases):
        return (
            self.chance.choice(edge_cases)
            if self.chance.random() < 1 / 6
            else typical_value
        )

    def base_id(self) -> str | None:
        return (
            HOT_ID
            if self.chance.random() < 1 / 3
            else self.pick(self.chance.choice(BASE_IDS), [None, "unknown"])
        )

    def customer_id(self) -> str | None:
        base_id = self.base_id()
        return None if base_id is None else base_id + self.chance.choice(SUFFIXES)

    def usual_numbers(self) -> dict[str, float]:
        tenure = self.chance.uniform(0, 75)
        charges = self.chance.uniform(18, 120)
        senior = self.chance.choice([0.0, 0.0, 0.98, 1.02])
        return dict(
            zip(
                schemas.NUMERIC_COLUMNS,
                (
                    senior,
                    tenure,
                    charges,
                    tenure * charges * self.chance.uniform(0.9, 1.1),
                ),
            )
        )

    def texts(self) -> dict:
        categoricals = {
            name: self.pick(self.chance.choice(values), EDGE_CASE_STRINGS)
            for name, values in TYPICAL_VALUES.items()
        }
        return {
            "customer_id": self.customer_id(),
            "agent_note": self.pick(None, EDGE_CASE_STRINGS),
            **categoricals,
        }

    def raw(self) -> dict:
        numerics = self.usual_numbers()
        return self.texts() | {
            name: self.pick(repr(value), EDGE_CASE_NUMERIC_STRINGS)
            for name, value in numerics.items()
        }

    def silver(self) -> dict:
        numerics = {
            name: self.pick(value, EDGE_CASE_NUMBERS)
            for name, value in self.usual_numbers().items()
        }
        return (
            self.texts()
            | numerics
            | {"churn": self.pick(int(self.chance.random() < 0.3), [0, 1, 1, 2])}
        )

    def raw_table(self) -> list[dict]:
        rows = [self.raw() for _ in range(400)]
        near_duplicates = [
            row | {"tenure": f" {row['tenure']}", "churn": "nope"} for row in rows[:60]
        ]
        blank_rows = [dict.fromkeys(rows[0], value) for value in (None, None, "", " ")]
        return [*rows, *rows[:40], *near_duplicates, *blank_rows, *[rows[0]] * 200]

    def source(self, index: int) -> dict:
        integer_fields = {
            name: self.pick(index % 2, [None, -1, 2**62])
            for name in ("senior_citizen", "tenure")
        }
        charges = self.silver()["monthly_charges"]
        return (
            self.raw()
            | integer_fields
            | {"customer_id": f' {index},"', "monthly_charges": charges}
        )

    def update(self, index: int) -> dict:
        day = self.pick(self.chance.randrange(6) / 2, [None, 0.999999])
        return update_row(index, day, self.pick(0, [0.4, 1, 20]), **self.silver())

    def score(self, model_name: str) -> dict:
        row = self.silver() | {"base_id": self.base_id(), "model_name": model_name}
        p_churn = (
            0.5
            if model_name == "tied"
            else self.pick(round(self.chance.random(), 2), EDGE_CASE_SCORES)
        )
        constant_labels = {"no leavers": 0, "no stayers": 1, "no outcomes": None}
        return row | {
            "p_churn": p_churn,
            "churn": constant_labels.get(model_name, self.pick(row["churn"], [None])),
        }

    def list_entry(self) -> tuple:
        split = self.pick(
            self.chance.choice(["train", "test"]), [None, "TRAIN", "holdout"]
        )
        return (
            self.base_id(),
            self.chance.choice(["first", "second", "First", ""]),
            split,
        )


def write_tables(folder: Path, **tables: list) -> Path:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return folder


def write_edge_case_tables(folder: Path) -> Path:
    """Write tables with nulls, duplicates, extreme values, malformed text and a hot key in a third of the rows."""
    generator = _RowGenerator()
    updates = [generator.update(index) for index in range(400)]
    models = ("plain", "Plain", "tied", "no leavers", "no stayers", "no outcomes")
    scores = [generator.score(name) for name in models for _ in range(250)]
    return write_tables(
        folder,
        source_subscribers=[generator.source(index) for index in range(200)],
        export_files=list(EXPORTS.items()),
        bronze_subscribers=generator.raw_table(),
        legacy_subscribers=generator.raw_table(),
        silver_subscribers=[generator.silver() for _ in range(1_200)],
        current_subscribers=[
            generator.silver() | {"customer_id": str(index)} for index in range(200)
        ],
        subscriber_updates=[*updates, *updates[::7]],
        experiment_lists=[
            *(generator.list_entry() for _ in range(400)),
            ("0001-ODD", "clean", "train"),
        ],
        holdout_scores=[*scores, *scores[::5]],
        allowed_values=[
            (name, value)
            for name, values in TYPICAL_VALUES.items()
            for value in (*values, "it's")
        ],
    )
