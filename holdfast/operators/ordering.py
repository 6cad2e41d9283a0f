"""Running totals, ranking and top-N selection over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from holdfast.concurrency import get_parallelism
from holdfast.sources.scratch import materialize

Order = Sequence[Column | str]

_MIN_SLICE_BITS = 10


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: Order, value_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive cumulative sum ``running_<name>`` and a group total ``total_<name>`` per value column.

    ``order_by`` must be unique within each group. A window partitioned by group would sort a whole group in one
    task. Instead, the table is sorted globally and split into small slices. Each slice is summed
    independently, starting from an offset: the group's sum over all preceding slices.
    """
    # Positions depend on the sort's nondeterministic partitioning, so materialize them to keep them stable.
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_position", monotonically_increasing_id())
    )
    # Slice size scales with the square root of the parallelism, which limits both the size and number of slices.
    slice_bits = _MIN_SLICE_BITS + get_parallelism(df.sparkSession).bit_length() // 2
    sliced_df = sorted_df.withColumn("_slice", shiftright("_position", slice_bits))

    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = sliced_df.groupBy("_slice", *by).agg(
        *[F.sum(F.sum(name)).over(preceding_slices).alias(name) for name in value_cols],
        *[
            F.sum(F.sum(name)).over(all_slices).alias(f"total_{name}")
            for name in value_cols
        ],
    )

    # Offset rows have a null position, so they sort first within their slice.
    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = sliced_df.unionByName(offsets_df, allowMissingColumns=True).select(
        *sorted_df.columns,
        *[
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in value_cols
        ],
        *[
            first(f"total_{name}").over(running_window).alias(f"total_{name}")
            for name in value_cols
        ],
    )
    return totals_df.filter(col("_position").isNotNull()).drop("_position")


def rank_within(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``rank_no``, a 1-based row number within each group. Scales to groups of any size."""
    numbered_df = running_totals(df.withColumn("row", lit(1)), by, order_by, ["row"])
    return numbered_df.select(
        *df.columns, col("running_row").cast("int").alias("rank_no")
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_no``.

    Up to Spark's window group limit threshold, each task applies the limit before the shuffle. For larger ``n``,
    a window would send a whole group to one task, so rows are ranked in slices instead.
    """
    can_push_down_limit = n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if can_push_down_limit:
        ranked_df = df.withColumn(
            "rank_no", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    else:
        ranked_df = rank_within(df, by, order_by)
    return ranked_df.filter(col("rank_no") <= n)
