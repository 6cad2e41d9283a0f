"""Tests for column expressions, focusing on edge cases where they differ from Spark's built-in functions."""

from __future__ import annotations

import csv
import io
import math
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from holdfast.functions import numbers, text
from holdfast.functions.csv import csv_fields, csv_header, csv_lines
from holdfast.functions.draws import uniform_draw
from holdfast.functions.ids import base_id, replica_suffix
from tests.rows import INF, NAN, collect_column, table

SNAKE_CASES = {
    "customerID": "customer_id",
    "MonthlyCharges": "monthly_charges",
    "StreamingTV": "streaming_tv",
    "CRMAccountRef": "crm_account_ref",
    " Total  Charges\t": "total_charges",
    "TOTAL__CHARGES": "total_charges",
    "line2Speed": "line2_speed",
    "tenure": "tenure",
    "": "",
}


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each given value of column ``x``."""

    def evaluate_expression(expression, values, data_type="string"):
        return collect_column(
            table(spark, [(value,) for value in values], f"x {data_type}").select(
                expression.alias("y")
            ),
            "y",
        )

    return evaluate_expression


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number_accepts_only_finite_decimals(evaluate, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "12": 12.0,
        " 12.5\t": 12.5,
        "-4": -4.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-2": 0.01,
        "\x0b7\n": 7.0,
    }
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "1,204.50",
        "12d",
        "0x1p3",
        "1 2",
        ".",
        "١٢",
        "\x001",
    ]
    assert evaluate(numbers.parse_number("x"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_integers_must_fit_64_bits(evaluate):
    texts = [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        str(-(2**63) - 1),
        " +007 ",
        "1.0",
        "1e2",
    ]
    assert evaluate(numbers.parse_integer("x"), texts) == [
        2**63 - 1,
        None,
        -(2**63),
        None,
        7,
        None,
        None,
    ]


def test_finite_or_null_nulls_nan_and_infinity_and_normalises_negative_zero(evaluate):
    results = evaluate(
        numbers.finite_or_null("x"), [NAN, INF, -INF, None, -1.5, 1e308, -0.0], "double"
    )
    assert results == [None, None, None, None, -1.5, 1e308, 0.0]
    assert math.copysign(1, results[-1]) == 1


def test_halves_round_away_from_zero_and_overflow_is_null(evaluate):
    cases = {
        0.5: 1,
        -0.5: -1,
        1.5: 2,
        2.5: 3,
        0.49999999999999994: 0,
        0.98: 1,
        2**31 - 0.6: 2**31 - 1,
    }
    cases |= dict.fromkeys([2**31 - 0.5, 1e300, NAN, INF, None])
    assert evaluate(numbers.round_to_int("x"), cases, "double") == list(cases.values())


def test_rounded_percent_equals_exact_arithmetic(spark):
    pairs = [
        (part, total)
        for total in (3, 160, 4_000, 20_000)
        for part in range(0, min(total, 1_000) + 1)
    ]
    pairs += [(201 * 10**8, 2 * 10**12), (201 * 10**8 - 1, 2 * 10**12)]
    df = table(spark, [*pairs, (0, 0)], "part bigint, whole bigint")
    expected = [
        math.floor(Fraction(10_000 * part, total) + Fraction(1, 2)) / 100
        for part, total in pairs
    ]
    assert collect_column(
        df.select(numbers.rounded_percent("part", "whole").alias("pct")), "pct"
    ) == [*expected, None]


def test_buckets_include_upper_bound(evaluate):
    bucket = numbers.bucketize(
        "x", [1, 2], ["low", "middle", "high"], missing="unknown"
    )
    expected = ["low", "low", "middle", "high", "unknown", "unknown", "unknown"]
    assert (
        evaluate(bucket, [-5.0, 1.0, 2.0, 2.01, None, NAN, -INF], "double") == expected
    )
    with pytest.raises(ValueError, match="one more label"):
        numbers.bucketize("x", [1, 2], ["low", "high"])


def test_replica_id_parsing_matches_only_one_exact_trailing_suffix(evaluate):
    cases = {
        "A-r0": ("A", "-r0"),
        "A-r007": ("A", "-r007"),
        "A-r0-r1": ("A-r0", "-r1"),
        "-r1": ("", "-r1"),
    }
    cases |= {
        customer_id: (customer_id, "")
        for customer_id in ("A", "A-R2", "A-r", "A-r1 ", "A-r1\n", "A-r١")
    }
    assert list(
        zip(evaluate(base_id("x"), cases), evaluate(replica_suffix("x"), cases))
    ) == list(cases.values())


def test_is_blank_matches_only_ascii_whitespace(evaluate):
    texts = ["", " \t\r\n\x0b\x0c", "\N{NO-BREAK SPACE}", " x", "\x01", None]
    assert evaluate(text.is_blank("x"), texts) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_equals_ignore_case_ignores_ascii_case_but_not_whitespace(evaluate):
    assert evaluate(
        text.equals_ignore_case("x", "yes"), ["yEs", " yes", "yeſ", None]
    ) == [True, False, False, None]


def test_snake_case_python_and_spark_implementations_match(evaluate):
    assert [text.snake_case_name(name) for name in SNAKE_CASES] == list(
        SNAKE_CASES.values()
    )
    names = [*SNAKE_CASES, *map("".join, product("aB1_ É", repeat=4))]
    assert evaluate(text.snake_case(col("x")), names) == [
        text.snake_case_name(name) for name in names
    ]


@settings(database=None, derandomize=True)
@given(st.text("abXY1_ É-"))
def test_snake_case_is_idempotent(name):
    normalised = text.snake_case_name(name)
    assert text.snake_case_name(normalised) == normalised


def test_escapes_special_characters_in_sql_literals_and_column_names(spark):
    edge_cases = ["it's", "back\\slash", "${spark.master}", "a`b.c", "two\nlines", "😀"]
    assert (
        list(
            spark.range(1)
            .select([expr(text.to_sql_literal(value)) for value in edge_cases])
            .first()
        )
        == edge_cases
    )
    assert spark.range(1).toDF("a`b.c").select(text.named("a`b.c")).first()[0] == 0


def test_csv_lines_splits_on_lf_or_crlf_and_skips_empty_lines(evaluate):
    texts = ["a\r\n\r\nb\n", "\n\r\nx\ry\r\r\nz", "", "\n", None]
    assert evaluate(csv_lines("x"), texts) == [
        ["a", "b"],
        ["x\ry\r", "z"],
        [],
        [],
        None,
    ]
    assert evaluate(csv_header("x"), texts) == ["a", "x\ry\r", None, None, None]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trips_stdlib_writer_output(evaluate, quoting):
    records = [
        list(record)
        for record in product(
            ["", "a", " ", ",", '"', '""', '","', "\\", "$1"], repeat=3
        )
    ]
    records.append(['"' * 50_000, "," * 50_000, "x" * 500_000])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert evaluate(csv_fields(col("x")), buffer.getvalue().splitlines()) == records


def test_csv_fields_returns_null_for_malformed_quoting(evaluate):
    # These lines are intentionally malformed.
    lines = ['a"b', '"a', '"a"b', ' "a"', '"a" ,b', '"""', 'a,"b""']
    assert evaluate(csv_fields(col("x")), lines) == [None] * len(lines)


def test_draws_are_uniform_and_independent_across_salts_and_seeds(spark):
    draws = [
        uniform_draw("side", "id"),
        uniform_draw("fold", "id"),
        uniform_draw("side", "id", seed=1),
    ]
    values = np.array(spark.range(20_000).select(draws).collect()).T
    assert values.min() >= 0 and values.max() < 1
    assert np.abs(np.sort(values) - np.linspace(0, 1, 20_000)).max() < 0.015
    assert np.abs(np.corrcoef(values) - np.eye(3)).max() < 0.03
