"""DuckDB SQL fragments shared by the query modules."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from holdfast.schemas import GOLD_COLUMNS, NUMERIC_COLUMNS, SERVICES, SUBSCRIBER_COLUMNS

WHITE_SPACE = r"[ \t\n\v\f\r]*"
BASE_ID = "regexp_replace(customer_id, '-r[0-9]+$', '')"
N_CHURNED = "count(*) FILTER (churn = 1)"
TENURE_BUCKET = """CASE WHEN NOT isfinite(tenure) THEN '4y+' WHEN tenure <= 12 THEN '0-1y'
    WHEN tenure <= 24 THEN '1-2y' WHEN tenure <= 48 THEN '2-4y' ELSE '4y+' END"""

LEGACY_COLUMNS = (
    "customer_id",
    "churn",
    "monthly_charges",
    "total_charges",
    "tenure",
    "internet_service",
    "tech_support",
    "online_backup",
    "streaming_tv",
    "payment_method",
    "senior_citizen",
    "agent_note",
)


def comma_separated(items: Iterable[str]) -> str:
    """Join the items with commas."""
    return ", ".join(items)


def union_all(items: Iterable, build_query: Callable[..., str]) -> str:
    """Build one query per item and combine them with UNION ALL."""
    return "\nUNION ALL ".join(f"({build_query(item)})" for item in items)


def blank(expr: str) -> str:
    """Build a predicate that matches strings that are empty or contain only ASCII whitespace."""
    return f"regexp_full_match({expr}, '{WHITE_SPACE}')"


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def parse_number(expr: str) -> str:
    """Build an expression that parses a decimal string as a finite double, or returns null if invalid."""
    pattern = rf"^{WHITE_SPACE}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){WHITE_SPACE}$"
    return finite_or_null(f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE)")


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns a double, or null if the denominator is 0."""
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0))"


def rounded_percent(count: str, total: str, scale: int = 100) -> str:
    """Build an expression for ``count`` as a percentage of ``total``, rounded half up to multiples of ``1 / scale``."""
    return f"((({count}) * {200 * scale} + ({total})) // (2 * ({total})))::DOUBLE / {scale}"


def categories(table: str, columns: Sequence[str], passthrough: str = "churn") -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``category``, retaining ``passthrough``."""
    query = union_all(
        columns,
        lambda name: f"SELECT '{name}' AS column_name, {name} AS category, {passthrough} FROM {table}",
    )
    return f"({query})"


def clean_raw_table(table: str, columns: Sequence[str] = SUBSCRIBER_COLUMNS) -> str:
    """Build a query that cleans and deduplicates a raw table into Silver rows."""
    exprs = {
        name: parse_number(name) if name in NUMERIC_COLUMNS else f"nullif({name}, '')"
        for name in columns
    }
    exprs["churn"] = "CASE WHEN lower(churn) = 'yes' THEN 1 ELSE 0 END"
    exprs["total_charges"] = (
        f"coalesce({exprs['total_charges']}, {exprs['tenure']} * {exprs['monthly_charges']})"
    )
    return f"""SELECT DISTINCT {comma_separated(f'{expr} AS {name}' for name, expr in exprs.items())}
        FROM {table} WHERE concat({comma_separated(columns)}) <> ''"""


def features(
    table: str, columns: Sequence[str] = SUBSCRIBER_COLUMNS, carry: Sequence[str] = ()
) -> str:
    """Build a query that derives Gold features from a table with the Silver schema."""
    service_flags = [
        f"coalesce(lower({name}) = 'yes', false)::INTEGER"
        for name in SERVICES
        if name in columns
    ]
    exprs = {name: name for name in (*columns, *carry)} | {
        "base_id": BASE_ID,
        "senior_citizen": "TRY_CAST(round(senior_citizen) AS INTEGER)",
        "tenure_bucket": TENURE_BUCKET,
        "avg_monthly_spend": "CASE WHEN tenure > 0 THEN total_charges / tenure ELSE monthly_charges END",
        "num_services": " + ".join(service_flags),
    }
    return f"""SELECT {comma_separated(f'{exprs[name]} AS {name}' for name in (*GOLD_COLUMNS, *carry) if name in exprs)}
        FROM (SELECT * REPLACE ({comma_separated(f'{finite_or_null(name)} AS {name}' for name in NUMERIC_COLUMNS)}) FROM {table})"""


DEDUPLICATED_SUBSCRIBERS = f"""
SELECT {BASE_ID} AS base_id, * FROM silver_subscribers
QUALIFY row_number() OVER (
    PARTITION BY {BASE_ID} ORDER BY {comma_separated(f'{name} NULLS FIRST' for name in SUBSCRIBER_COLUMNS)}) = 1
"""


VALID_SUBSCRIBER_SCORES = f"""
SELECT * FROM holdout_scores WHERE base_id IS NOT NULL AND churn IN (0, 1) AND p_churn BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY model_name, base_id
    ORDER BY p_churn DESC, churn DESC, coalesce({finite_or_null("monthly_charges")}, 0) DESC) = 1
"""
