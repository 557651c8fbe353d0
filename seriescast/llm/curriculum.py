"""Mix sources according to target weights that may change during training.

A source's ``schedule`` lists its weight at evenly spaced points from the start of training to the
end, with linear interpolation in between. Its integral is the source's cumulative demand in words.
The full integral determines the source's target word count, and a document is scheduled at the
point where the demand reaches its middle word. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    coalesce,
    col,
    count,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    signum,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from seriescast.llm.frames import (
    DOC_KEY,
    doc_key_columns,
    first_row_per_group,
    null_safe_join,
    materialize,
    with_prefix_sum,
)
from seriescast.llm.words import word_count

_ROW_KEY = (*DOC_KEY, "source")


@dataclass(frozen=True)
class MixSpec:
    """Source mixing settings.

    ``budget`` is the size of the mix as a multiple of the corpus word count. No document is
    sampled more than ``max_epochs`` times.
    """

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with null last."""
    sources = docs.select("source", col("source").isNull().alias("is_null")).distinct()
    ranked = with_prefix_sum(sources, "rank", lit(1), ["is_null", "source"])
    schedule_array = array(
        *[lit([float(weight) for weight in weights]) for weights in schedules]
    )
    schedule_index = (col("rank") % len(schedules)).cast("int")
    return ranked.select(
        "source", get(schedule_array, schedule_index).alias("schedule")
    )


def plan_curriculum(
    docs: DataFrame, schedules: DataFrame, spec: MixSpec = MixSpec()
) -> DataFrame:
    """Return zero or more training ``positions``, between 0 and 1, for each input row.

    Also returns ``doc_id``, ``source``, the row's ``size`` in words, and its source's
    ``source_size`` and ``target``. ``schedules`` has one row per ``source``, with at least two
    weights in its ``schedule``; sources with no schedule or zero weight are not sampled. A null
    source is treated like any other. Documents are sampled whole, in a seeded order, and skipped if
    they have no words. Rows with the same id, text and source all count and are sampled together.
    """
    plan = _build_plan(docs, schedules, spec).withColumn(
        "row", explode(sequence(lit(1), "rows"))
    )
    return plan.select("doc_id", "source", "size", "source_size", "target", "positions")


def build_curriculum(
    docs: DataFrame, schedules: DataFrame, spec: MixSpec = MixSpec()
) -> DataFrame:
    """Resample rows according to ``plan_curriculum``, range-sorted by an added ``position``."""
    plan = materialize(
        _build_plan(docs, schedules, spec).select(*_ROW_KEY, "positions"), "positions"
    )
    joined = null_safe_join(
        docs.select(*doc_key_columns(), "source", struct("*").alias("row")),
        plan,
        _ROW_KEY,
    )
    sampled = joined.select("row", *DOC_KEY, explode("positions").alias("position"))
    row = col("row").withField("position", col("position")).alias("row")
    return sampled.orderBy("position", *DOC_KEY).select(row).select("row.*")


def allocate_source_targets(sources: DataFrame, spec: MixSpec = MixSpec()) -> DataFrame:
    """Add a ``target`` word count, given one row per source with ``source_size`` and ``weight``.

    The budget is split by weight. Any excess over a source's cap is redistributed to the others.
    """
    cap = spec.max_epochs * col("source_size") * signum("weight")
    total_words, total_weight = (
        total or 0 for total in sources.groupBy().sum("source_size", "weight").first()
    )
    # Sources reach their caps in this order. Assuming that only the preceding sources are capped
    # never overestimates the words per unit of weight and is exact for one row, so take the max.
    sort_keys = ["fills_at", "source"]
    cumulative = sources.where("weight > 0").withColumn("fills_at", cap / col("weight"))
    cumulative = with_prefix_sum(cumulative, "full_words", cap, sort_keys)
    cumulative = with_prefix_sum(cumulative, "full_weight", col("weight"), sort_keys)
    words_per_weight = try_divide(
        spec.budget * total_words - col("full_words"), total_weight - col("full_weight")
    )
    words_per_weight = cumulative.agg(F.max(words_per_weight)).first()[0] or 0.0
    return sources.withColumn("target", least(cap, words_per_weight * col("weight")))


def _build_plan(docs: DataFrame, schedules: DataFrame, spec: MixSpec) -> DataFrame:
    sizes = docs.select(
        *doc_key_columns(), "doc_id", "source", word_count("text").alias("size")
    )
    sizes = sizes.groupBy(*sizes.columns).agg(count("*").alias("rows"))
    random_key = xxhash64(lit(spec.seed), *DOC_KEY)
    sizes = sizes.withColumns({"words": col("size") * col("rows"), "draw": random_key})
    doc_offsets = with_prefix_sum(
        sizes, "before", col("words"), ["draw", *DOC_KEY], within=["source"]
    )
    doc_offsets = materialize(doc_offsets.drop("draw"), "queues")
    sources = materialize(
        _with_partial_epoch(
            doc_offsets, _build_source_stats(doc_offsets, schedules, spec)
        ),
        "targets",
    )

    midpoint = col("before") + col("words") / 2
    in_partial_epoch = col("before") + col("words") <= col("rest")
    epochs = F.filter(
        sequence(lit(0), lit(spec.max_epochs)),
        lambda epoch: (col("words") > 0)
        & (epoch < col("epochs") + in_partial_epoch.cast("int")),
    )
    word_offsets = transform(
        epochs, lambda epoch: epoch * col("source_size") + midpoint
    )
    fills_gap = (col("words") > 0) & (col("before") == col("closer"))
    gap_midpoint = col("target") - col("gap") / 2
    word_offsets = when(fills_gap, array_append(word_offsets, gap_midpoint)).otherwise(
        word_offsets
    )
    positions = transform(
        word_offsets, lambda offset: _invert_schedule(offset / col("target"))
    )
    return null_safe_join(doc_offsets, sources, ["source"]).withColumn(
        "positions", positions
    )


def _build_source_stats(
    sizes: DataFrame, schedules: DataFrame, spec: MixSpec
) -> DataFrame:
    """Compute each source's integrated schedule and ``target`` word count.

    The target is also split into full ``epochs`` and a remainder, ``rest``.
    """
    totals = sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    schedule = col("schedule").cast("array<double>")
    sources = null_safe_join(
        totals, schedules.select("source", schedule), ["source"], "left"
    )
    areas = aggregate(
        sequence(lit(1), array_size("schedule") - 1),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (schedule[i - 1] + schedule[i]) / 2
        ),
    )
    sources = materialize(sources.withColumn("areas", areas), "sources")
    weight = coalesce(element_at("areas", -1) / (array_size("areas") - 1), lit(0.0))
    targets = allocate_source_targets(sources.withColumn("weight", weight), spec)
    epochs = floor(col("target") / greatest("source_size", lit(1)))
    remainder = col("target") - epochs * col("source_size")
    return targets.withColumns({"epochs": epochs, "rest": remainder})


def _with_partial_epoch(doc_offsets: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the last epoch's unfilled ``gap`` and ``closer``, the offset of the document to fill it.

    The remaining document closest in size to the gap is chosen, but only if including it brings
    the source closer to its target.
    """
    remaining = null_safe_join(
        doc_offsets, sources.select("source", "rest"), ["source"]
    )
    remaining = remaining.where("words > 0 AND before + words > rest")
    gaps = remaining.where("before <= rest").selectExpr(
        "source", "rest - before AS gap"
    )
    candidates = null_safe_join(remaining, materialize(gaps, "gaps"), ["source"]).where(
        "words < 2 * gap"
    )
    best_fits = first_row_per_group(
        candidates, ["source"], [F.abs(col("words") - col("gap")), "before"]
    )
    gap_fillers = best_fits.selectExpr("source", "gap", "before AS closer")
    return null_safe_join(sources, gap_fillers, ["source"], "left")


def _invert_schedule(fraction: Column) -> Column:
    """Invert a source's integrated schedule to find where it reaches ``fraction`` of its target."""
    areas, weights = col("areas"), col("schedule")
    target_area = fraction * element_at(areas, -1)
    segment = size(F.filter(areas, lambda area: area < target_area)) - 1
    remaining_area = target_area - areas[segment]
    start_weight = weights[segment]
    slope = weights[segment + 1] - start_weight
    end_weight = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
    )
    return (segment + 2 * remaining_area / (start_weight + end_weight)) / (
        size(weights) - 1
    )
