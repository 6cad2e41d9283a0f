"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that give each source its target word count, choose those with the lowest relative entropy to
sampling every document once. The convex dual of this problem has one Lagrange multiplier per source, its ``tilt``, and
a document's expected number of copies is ``min(exp(tilt * size), max_copies)``. Long documents are therefore upsampled
or downsampled more strongly than short ones. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    col,
    equal_null,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    signum,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from holdfast.concurrency import estimate_num_tasks
from holdfast.functions.draws import SEED, uniform_draw
from holdfast.llm.documents import doc_id, pack_rows, unpack_rows, text_or_empty
from holdfast.operators.joins import LookupTable
from holdfast.operators.ordering import running_totals
from holdfast.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3

_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 100
_ROUNDING_TOLERANCE = 0.005
_ROUNDING_PASS_SCHEMA = "struct<shortest: double, longest: double, cutoff: double, direction: double, words: bigint>"


def mix_report(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """Return doc_id, size, source_size, target, taken, source, rate and copies for each row. Sizes are word counts.

    The word budget, ``share`` times the corpus size, is allocated according to ``weights`` (source, weight). Each
    target is capped at ``max_copies`` times the source's size, and any shortfall is redistributed to the other sources
    by weight. A source's total ``taken`` differs from its target by at most half a document. If that error exceeds
    0.5%, shorter documents, where available, are rounded in the opposite direction to compensate.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and duplicate weight entries
    are summed. A document with no words gets one copy if its source has a weight. Rows with the same ID and text get
    the same number of copies and count as one document for the error bound above. Null IDs are allowed, null text is
    treated as empty, and long texts are not truncated. Extra columns are ignored, and empty input returns an empty
    result.
    """
    sizes = materialize(documents.select(doc_id(), *_sampling_columns(seed)))
    with_copies = _with_copies(
        _build_sampling_plan(sizes, weights, share, max_copies).join(sizes), max_copies
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return with_copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """Return the resampled corpus with all columns, repeating each document ``copies`` times (see ``mix_report``)."""
    plan = _build_sampling_plan(
        materialize(documents.select(*_sampling_columns(seed))),
        weights,
        share,
        max_copies,
    )
    with_copies = _with_copies(
        plan.join(pack_rows(documents, *_sampling_columns(seed))), max_copies
    )
    return unpack_rows(
        with_copies.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def _sampling_columns(seed: int) -> list[Column]:
    return [
        col("source"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        uniform_draw("mix", doc_id(), text_or_empty(), seed=seed).alias("draw"),
    ]


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> LookupTable:
    """Build a per-source lookup table of the parameters that determine each document's copy count."""
    if max_copies < 1 or share < 0:
        raise ValueError(
            "max_copies must be at least 1, and share must not be negative"
        )
    histogram = materialize(
        sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    n_tasks = estimate_num_tasks(sizes.sparkSession, histogram.count())
    histogram = histogram.coalesce(n_tasks)

    weight = col("weight").cast("double")
    valid_weights = (
        weights.filter((weight > 0) & (weight < math.inf))
        .groupBy("source")
        .agg(F.sum(weight).alias("weight"))
    )
    totals = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = materialize(
        LookupTable(valid_weights, ["source"])
        .join(totals, "left")
        .fillna({"weight": 0.0})
        .coalesce(n_tasks)
    )

    tilts = _solve_dual(
        histogram, _with_targets(sources, share, max_copies), max_copies, n_tasks
    )
    shortfall = col("target") - F.sum(col("words") * floor(_sampling_rate(max_copies)))
    rounded_down = (
        tilts.join(histogram)
        .groupBy(*sources.columns, "target", "tilt")
        .agg(shortfall.alias("missing"))
    )
    return _plan_rounding_passes(sizes, rounded_down, max_copies, n_tasks)


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Increase the words per unit of weight until the uncapped sources cover the shortfall of the capped ones.
    """
    capacity = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = col("weight") * level > capacity
        remaining = F.sum("source_size") * share - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).collect()[0][0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(col("weight") * level, capacity))
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _solve_dual(
    histogram: DataFrame, targets: DataFrame, max_copies: int, n_tasks: int
) -> LookupTable:
    """Solve the dual problem with Newton's method, using one aggregation over the size histogram per iteration.

    The gradient is a source's expected word count minus its target, and the Hessian is diagonal. The gradient's sign
    brackets the optimum between ``low`` and ``high``. A step that would leave the bracket falls back to bisection.
    """
    size, tilt, target, gradient = map(col, ("size", "tilt", "target", "gradient"))
    # At these bounds, every document with words gets zero copies or max_copies, respectively.
    min_tilt = -1000.0
    max_tilt = math.log(max_copies) + 1
    initial = (
        when(target == 0, min_tilt)
        .when(target >= col("source_size") * max_copies, max_tilt)
        .otherwise(0.0)
    )
    state = targets.withColumns(
        {"tilt": initial, "low": lit(min_tilt), "high": lit(max_tilt)}
    )
    tilts = LookupTable(state, ["source"])

    expected_words = col("words") * _sampling_rate(max_copies)
    newton = tilt - try_divide(gradient, col("hessian"))
    low, high = col("low"), col("high")
    next_tilt = (
        when(col("solved"), tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        derivatives = (
            tilts.join(histogram)
            .groupBy(*state.columns)
            .agg(
                (F.sum(expected_words) - target).alias("gradient"),
                F.sum(
                    when(tilt * size <= math.log(max_copies), expected_words * size)
                ).alias("hessian"),
            )
        )
        bracketed = derivatives.withColumns(
            {
                "low": when(gradient < 0, tilt).otherwise(low),
                "high": when(gradient > 0, tilt).otherwise(high),
                "solved": F.abs(gradient) <= greatest(target * _TOLERANCE, lit(0.25)),
            }
        )
        tilts = LookupTable(
            bracketed.withColumn("tilt", next_tilt).coalesce(n_tasks), ["source"]
        )
        if tilts.rows.filter("NOT solved").isEmpty():
            return tilts
    raise ArithmeticError(
        f"the mixing rates did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _sampling_priority(max_copies: int) -> Column:
    """Return the Pareto sampling priority (Rosén, 1997).

    Documents with the lowest values get an extra copy, with probability close to the fractional part of their rate.
    """
    fraction = _sampling_rate(max_copies) % 1
    draw = col("draw")
    return try_divide(draw * (1 - fraction), (1 - draw) * fraction)


def _plan_rounding_passes(
    sizes: DataFrame, sources: DataFrame, max_copies: int, n_tasks: int
) -> LookupTable:
    """Add the rounding ``passes`` that cover each source's ``missing`` words with whole copies.

    A pass rounds documents up in priority order, or down in reverse order if the source is over its target. A long
    document can stop a pass far from the target. The next pass skips such documents and sorts only the sources that
    are still outside the tolerance.
    """
    step = col("step")
    sources = sources.withColumns(
        {
            "passes": array().cast(f"array<{_ROUNDING_PASS_SCHEMA}>"),
            "is_open": lit(True),
        }
    )
    while True:
        plan = LookupTable(sources.coalesce(n_tasks), ["source"])
        if plan.rows.filter("is_open").isEmpty():
            return plan
        steps = _plan_next_pass(plan.join(sizes).filter("is_open"), max_copies).toDF(
            "step_source", "step"
        )
        sources = (
            plan.rows.join(steps, equal_null("source", "step_source"), "left")
            .withColumn("passes", array_compact(array_append("passes", step)))
            .withColumn(
                "missing",
                col("missing") - zeroifnull(step["direction"] * step["words"]),
            )
            .withColumn(
                "is_open",
                step["words"].isNotNull()
                & (F.abs("missing") > _allowed_rounding_error()),
            )
            .select(*sources.columns)
        )


def _allowed_rounding_error() -> Column:
    return col("target") * _ROUNDING_TOLERANCE


def _plan_next_pass(docs_with_plan: DataFrame, max_copies: int) -> DataFrame:
    """Plan each source's next rounding pass.

    Use the documents that fit within the gap to the target or, if those are insufficient, the smallest oversized one.
    """
    size = col("size")
    available = col("offered")
    gap = F.abs("missing")
    direction = signum("missing")
    is_eligible = _is_rounded_up(max_copies) == (direction < 0)
    fits_gap = size <= gap + _allowed_rounding_error()
    # In the first two passes, a long document may overshoot by as much as short documents can offset. Later passes
    # must reduce the error.
    can_offset = ~is_eligible & (size <= gap / 2) & (F.size("passes") < 2)
    sort_key = when(is_eligible, direction * _sampling_priority(max_copies)).alias(
        "place"
    )
    candidates = (
        docs_with_plan.filter(_sampling_priority(max_copies).isNotNull())
        .groupBy(
            "source",
            "target",
            "missing",
            sort_key,
            when(is_eligible & ~fits_gap, size).alias("oversize"),
        )
        .agg(
            F.sum(size).alias("words"),
            F.sum(when(is_eligible & fits_gap, size).otherwise(0)).alias("offered"),
            F.sum(when(can_offset, size).otherwise(0)).alias("returnable"),
            (F.sum(size) - F.max(size)).alias("repeated"),
        )
    )
    cumulative = running_totals(
        candidates, ["source"], ["source", "place", "oversize"], ["offered"]
    )

    excess = col("running_offered") - gap
    is_selected = (
        (available > 0)
        & (excess < available / 2)
        & (excess <= _allowed_rounding_error() + col("repeated"))
    )
    cutoff = F.max(when(is_selected, col("place")))
    n_words = F.sum(when(is_selected, available))
    fill_pass = struct(
        lit(0), gap + _allowed_rounding_error(), cutoff, direction, n_words
    ).cast(_ROUNDING_PASS_SCHEMA)
    single_doc_pass = struct("oversize", "oversize", "place", direction, "words").cast(
        _ROUNDING_PASS_SCHEMA
    )
    oversize_pass = F.min(when(col("oversize").isNotNull(), single_doc_pass))
    residual = gap - F.sum(available)
    is_closer = (residual > _allowed_rounding_error()) & (
        oversize_pass["words"] - gap - F.sum("returnable") < residual
    )
    step = when(is_closer, oversize_pass).otherwise(fill_pass).alias("step")
    return (
        cumulative.groupBy("source", "target", "missing")
        .agg(step)
        .select("source", "step")
    )


def _is_rounded_up(max_copies: int) -> Column:
    """Return whether a document is rounded up, as determined by the last pass that applies to it."""

    def apply_pass(acc: Column, step: Column) -> Column:
        within_cutoff = (
            step["direction"] * _sampling_priority(max_copies) <= step["cutoff"]
        )
        applies = within_cutoff & col("size").between(step["shortest"], step["longest"])
        return when(applies, step["direction"] > 0).otherwise(acc)

    return aggregate("passes", lit(False), apply_pass)


def _with_copies(docs_with_plan: DataFrame, max_copies: int) -> DataFrame:
    rate = when(col("weight") > 0, _sampling_rate(max_copies)).otherwise(0.0)
    copies = floor(rate).cast("int") + _is_rounded_up(max_copies).cast("int")
    return docs_with_plan.withColumns({"rate": rate, "copies": copies})
