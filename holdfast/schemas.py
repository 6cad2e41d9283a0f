"""The subscriber data model: column groups and the declared schema of every table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The columns of a subscriber record, in table order.
SUBSCRIBER_COLUMNS = (
    "customer_id",
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "tenure",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "contract",
    "paperless_billing",
    "payment_method",
    "monthly_charges",
    "total_charges",
    "churn",
)

# Optional add-on services for an internet subscription.
SERVICES = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

# The columns of the Gold feature table, in table order.
GOLD_COLUMNS = (
    "base_id",
    "customer_id",
    "tenure",
    "monthly_charges",
    "senior_citizen",
    "partner",
    "dependents",
    "contract",
    "payment_method",
    "internet_service",
    "online_security",
    "tech_support",
    "paperless_billing",
    "tenure_bucket",
    "avg_monthly_spend",
    "num_services",
    "churn",
)

MEASURE_COLUMNS = ("tenure", "monthly_charges", "total_charges")
NUMERIC_COLUMNS = ("senior_citizen", *MEASURE_COLUMNS)
CATEGORICAL_COLUMNS = tuple(
    name
    for name in SUBSCRIBER_COLUMNS
    if name not in ("customer_id", "churn", *MEASURE_COLUMNS)
)
TEXT_CATEGORICAL_COLUMNS = tuple(
    name for name in CATEGORICAL_COLUMNS if name != "senior_citizen"
)


def build_schema(columns: Iterable[str], **types: DataType) -> StructType:
    """Build a schema from column names, using ``StringType`` unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


RAW = build_schema(SUBSCRIBER_COLUMNS)
SOURCE = build_schema(
    SUBSCRIBER_COLUMNS,
    senior_citizen=LongType(),
    tenure=LongType(),
    monthly_charges=DoubleType(),
)
SILVER = build_schema(
    SUBSCRIBER_COLUMNS,
    churn=IntegerType(),
    **dict.fromkeys(NUMERIC_COLUMNS, DoubleType()),
)
UNLABELLED = StructType([field for field in SILVER if field.name != "churn"])
UPDATES = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("sent_at", TimestampNTZType()),
        *SILVER,
    ]
)
SCORES = build_schema(
    (
        "base_id",
        "model_name",
        "p_churn",
        "churn",
        "contract",
        "internet_service",
        "tech_support",
        "monthly_charges",
    ),
    p_churn=DoubleType(),
    churn=IntegerType(),
    monthly_charges=DoubleType(),
)
EXPORT_FILES = build_schema(("file_name", "csv_text"))
EXPERIMENT_LISTS = build_schema(("base_id", "experiment", "side"))
ALLOWED_VALUES = build_schema(("column_name", "allowed_value"))


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in the DataFrame, in the order given."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any of ``columns`` is missing from the DataFrame."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise SchemaError(f"missing columns: {', '.join(missing_columns)}")


def require_types(df: DataFrame, schema: StructType) -> None:
    """Raise ``SchemaError`` if a column's type differs from the one declared in ``schema``."""
    type_mismatches = [
        f"{field.name} is {field.dataType.simpleString()}, not {schema[field.name].dataType.simpleString()}"
        for field in df.schema
        if field.name in schema.names and field.dataType != schema[field.name].dataType
    ]
    if type_mismatches:
        raise SchemaError("; ".join(type_mismatches))
