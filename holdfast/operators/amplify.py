"""Scale a small source table up with near-duplicate rows for load testing."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.types import NumericType

from holdfast.concurrency import estimate_num_tasks
from holdfast.functions.draws import SEED, row_hash, uniform_draw
from holdfast.functions.ids import replica_id
from holdfast.functions.text import named

NOISE = 0.02
_REPLICAS_PER_BLOCK = 100


def amplify(
    source_df: DataFrame,
    factor: int,
    *,
    id_column: str = "customer_id",
    exclude: Collection[str] = (),
    noise: float = NOISE,
    seed: int = SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Replace each row with ``factor`` replicas. A factor of 1 or less returns the source unchanged.

    Each replica's id gets a numeric suffix, and its numeric columns, except those in ``exclude``, are scaled
    by a single multiplier within ``noise`` of 1. The output is deterministic for a given source. Pass
    ``n_rows`` if the source row count is already known to avoid recounting.
    """
    if factor <= 1:
        return source_df

    n_rows = source_df.count() if n_rows is None else n_rows
    # Repartition the replica blocks before exploding them, so the full-size output is never shuffled.
    blocks = source_df.select(
        "*",
        row_hash(source_df.columns).alias("_row"),
        explode(sequence(lit(0), lit(factor - 1), lit(_REPLICAS_PER_BLOCK))).alias(
            "_first"
        ),
    ).repartition(estimate_num_tasks(source_df.sparkSession, n_rows * factor))
    last_replica_index = least(col("_first") + _REPLICAS_PER_BLOCK, lit(factor)) - 1
    replicas = blocks.withColumn(
        "_replica", explode(sequence("_first", last_replica_index))
    ).withColumn(
        "_multiplier",
        (1 - noise) + 2 * noise * uniform_draw("noise", "_row", "_replica", seed=seed),
    )

    column_overrides = {
        field.name: named(field.name) * col("_multiplier")
        for field in source_df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    }
    if id_column in source_df.columns:
        column_overrides[id_column] = replica_id(
            named(id_column).cast("string"), col("_replica")
        )
    return replicas.select(
        [
            column_overrides.get(name, named(name)).alias(name)
            for name in source_df.columns
        ]
    )
