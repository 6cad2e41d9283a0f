"""Subscriber id expressions. A replica's id is the original subscriber's ``base_id`` plus ``-r`` and a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, regexp_replace

_REPLICA_SUFFIX_PATTERN = r"-r[0-9]+\z"


def replica_id(customer_id: Column | str, replica_number: Column) -> Column:
    """Append a replica suffix to the subscriber id. Return null if the id is null."""
    return concat(customer_id, lit("-r"), replica_number.cast("string"))


def base_id(customer_id: Column | str = "customer_id") -> Column:
    """Strip one trailing replica suffix from the id."""
    return regexp_replace(customer_id, _REPLICA_SUFFIX_PATTERN, "")


def replica_suffix(customer_id: Column | str = "customer_id") -> Column:
    """Return the id's trailing replica suffix, or an empty string if it has none."""
    return regexp_extract(customer_id, _REPLICA_SUFFIX_PATTERN, 0)
