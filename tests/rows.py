"""Helpers for building small test DataFrames. All subscriber data is synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.schemas import SERVICES, SUBSCRIBER_COLUMNS

NAN, INF = math.nan, math.inf
FEED_START_DATE = datetime(2025, 3, 1)

_DEFAULT_VALUES = {
    "customer_id": "1234-ABCDE",
    "gender": "Female",
    "senior_citizen": 0.0,
    "partner": "Yes",
    "dependents": "No",
    "tenure": 10.0,
    "phone_service": "Yes",
    "multiple_lines": "No",
    "internet_service": "DSL",
    **dict.fromkeys(SERVICES, "No"),
    "contract": "One year",
    "paperless_billing": "Yes",
    "payment_method": "Mailed check",
    "monthly_charges": 50.0,
    "total_charges": 400.0,
    "churn": 0,
}


def silver_row(**changes) -> dict:
    """Return a default Silver row with the given overrides."""
    return {name: _DEFAULT_VALUES[name] for name in SUBSCRIBER_COLUMNS} | changes


def raw_row(**changes) -> dict:
    """Return the default row as raw strings, with the given overrides."""
    return {
        name: str(value) for name, value in silver_row(churn="No").items()
    } | changes


def update_row(
    update_id: int, day: float | None = 0, days_late: float = 0, **changes
) -> dict:
    """Return a change feed row whose ``changed_at`` is ``day`` days after the feed start (null if ``day`` is None)."""
    changed_at = None if day is None else FEED_START_DATE + timedelta(days=day)
    sent_at = (changed_at or FEED_START_DATE) + timedelta(days=days_late)
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "sent_at": sent_at,
        **silver_row(**changes),
    }


def make_synthetic_subscribers(
    n_subscribers: int, n_replicas: int = 1, seed: int = 1
) -> list[dict]:
    """Generate Silver rows whose churn depends only on contract and tenure, giving models a signal to learn."""
    rng = random.Random(seed)
    contract_log_odds = {"Month-to-month": 1.8, "One year": 0.0, "Two year": -1.5}
    rows = []
    for i in range(n_subscribers):
        contract = rng.choice(list(contract_log_odds))
        tenure = rng.randrange(73)
        charges = rng.uniform(20, 120)
        attributes = {
            "contract": contract,
            "total_charges": tenure * charges,
            "senior_citizen": float(rng.random() < 0.2),
            "internet_service": rng.choice(["DSL", "Fiber optic", "No"]),
            "payment_method": rng.choice(["Electronic check", "Mailed check"]),
            "churn": int(
                rng.random()
                < 1 / (1 + math.exp(0.05 * tenure - contract_log_odds[contract]))
            ),
            **{
                name: rng.choice(["Yes", "No"])
                for name in ("partner", "dependents", "tech_support")
            },
        }
        for replica in range(n_replicas):
            noise = rng.uniform(0.98, 1.02)
            jittered_values = {
                "tenure": tenure * noise,
                "monthly_charges": charges * noise,
            }
            rows.append(
                silver_row(
                    customer_id=f"{i:04d}-PLANT-r{replica}",
                    **attributes,
                    **jittered_values,
                )
            )
    return rows


def _to_arrow_table(
    records: Iterable[Mapping | Sequence], schema: StructType
) -> pa.Table:
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def table(
    spark: SparkSession, records: Iterable[Mapping | Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from records, each a mapping keyed by column name or a sequence in column order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def write_parquet(
    path: Path, records: Iterable[Mapping | Sequence], schema: StructType
) -> None:
    """Write the records to a single Parquet file without using Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(records, schema), path)


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column's values into a list, preserving row order."""
    return [row[column] for row in df.collect()]


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is repeated"
    return rows_by_key
