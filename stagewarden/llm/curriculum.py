"""Curriculum data mixing with time-varying source weights, using only built-in functions.

A source's *schedule* lists its weight at evenly spaced points from the start of training (0) to
the end (1), with linear interpolation between them. The area under the schedule determines the
source's target size, and the area up to a given time is its cumulative demand. Each source's
documents follow the same random order in every epoch, and a document's *position* is the time at
which cumulative demand reaches its midpoint. Sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewarden.llm.columns import nested_literal, row_struct, word_count
from stagewarden.session import get_shuffle_partitions
from stagewarden.storage.scratch import materialize


def _source_sort_key(source: str) -> Column:
    """Return a non-null key that sorts sources by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("source_key")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, ordered by code point with null last."""
    schedule_index = (
        F.row_number().over(Window.orderBy(_source_sort_key("source"))) - 1
    ) % len(schedules)
    weights = F.get(nested_literal(schedules, "array<array<double>>"), schedule_index)
    return docs.select("source").distinct().select("source", weights.alias("weights"))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``areas``, the cumulative integral at each schedule point, and ``mean_weight``."""
    raw = F.col("weights").cast("array<double>")
    is_valid = (F.size(raw) > 0) & F.forall(raw, lambda weight: weight >= 0)
    weights = F.when(
        is_valid, F.when(F.size(raw) == 1, F.concat(raw, raw)).otherwise(raw)
    )
    error = F.raise_error(
        F.lit("A schedule needs at least one weight, and none below 0.")
    )
    return (
        schedules.groupBy(_source_sort_key("source"))
        .agg(F.max(weights.otherwise(error)).alias("weights"))
        .selectExpr(
            "*",
            """aggregate(
                 sequence(1, size(weights) - 1),
                 array(0D),
                 (areas, i) -> array_append(areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2)
               ) AS areas""",
        )
        .selectExpr("*", "element_at(areas, -1) / (size(areas) - 1) AS mean_weight")
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's limit.

    This is water-filling: sources saturate in order of limit per unit of weight. Assuming that all
    preceding sources are saturated gives a candidate size per unit of weight for the rest, and the
    true value is the largest candidate. The windows hold only one row per source.
    """
    limit = F.col("source_size") * max_epochs
    weight = F.coalesce("mean_weight", F.lit(0.0))
    window = Window.orderBy(F.try_divide(limit, weight).asc_nulls_last(), "source_key")
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    full_window = window.rowsBetween(first, last)
    budget = F.sum("source_size").over(full_window) * budget_share
    allocated = F.coalesce(F.sum(limit).over(window.rowsBetween(first, -1)), F.lit(0))
    per_weight = F.try_divide(
        budget - allocated, F.sum(weight).over(window.rowsBetween(0, last))
    )
    share = weight * F.coalesce(F.max("per_weight").over(full_window), F.lit(0.0))
    return sources.withColumn("per_weight", per_weight).select(
        "source_key",
        "source_size",
        "weights",
        "areas",
        F.least(limit, share).alias("target"),
    )


def _invert_schedule_integral(area: Column) -> Column:
    """Return when the schedule's integral reaches ``area``, solving a quadratic in one segment."""
    num_segments = F.size("areas") - 1
    segment = F.least(F.size(F.filter("areas", lambda x: x <= area)), num_segments) - 1
    residual = area - F.get("areas", segment)
    w_start = F.get("weights", segment)
    w_end = F.get("weights", segment + 1)
    w_at_area = F.sqrt(
        F.greatest(w_start * w_start + 2 * (w_end - w_start) * residual, F.lit(0))
    )
    return (
        segment + F.zeroifnull(F.try_divide(2 * residual, w_start + w_at_area))
    ) / num_segments


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return a ``row`` struct, ``size``, ``source_size``, ``target`` and ``positions`` per row.

    ``schedules`` maps each ``source`` to an array of ``weights``; unscheduled sources get no
    budget. ``size`` is the document size, in words by default. The budget is ``budget_share``
    times the total size, and no source is read more than ``max_epochs`` times. Documents are
    sampled whole, once per entry of ``positions``, so each source ends within half a document of
    its target.

    Null is treated as a regular source. Documents of size 0, such as null texts, are never
    sampled. Duplicate rows are separate documents, and empty input gives empty output. The plan
    depends on the rows and ``seed``, not on partitioning, except that rows with the same source,
    id and size may swap positions. Running totals are computed per hash bucket (``slice``), so no
    task processes an entire source.
    """
    size = F.zeroifnull(word_count("text") if size is None else size).cast("long")
    slice_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    bucketed = (
        docs.select(row_struct(), _source_sort_key("source"), size.alias("size"))
        .withColumn("ticket", F.xxhash64(F.lit(seed), "row.doc_id", "size"))
        .withColumn("slice", F.shiftright("ticket", 64 - slice_bits))
    )
    slices = materialize(
        bucketed.groupBy("source_key", "slice").agg(F.sum("size").alias("total"))
    )
    sources = slices.groupBy("source_key").agg(F.sum("total").alias("source_size"))
    scheduled = sources.join(_integrate_schedules(schedules), "source_key", "left")
    running_total = F.sum("total").over(
        Window.partitionBy("source_key").orderBy("slice")
    )
    slice_offsets = materialize(
        slices.withColumn("opening", running_total - F.col("total")).join(
            _allocate_budget(scheduled, budget_share, max_epochs), "source_key"
        )
    )
    slice_window = (
        Window.partitionBy("source_key", "slice")
        .orderBy("ticket", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.col("opening") + F.sum("size").over(slice_window) - F.col("size") / 2
    sampled_offsets = F.filter(
        F.array(
            [
                F.col("middle") + epoch * F.col("source_size")
                for epoch in range(max_epochs)
            ]
        ),
        lambda offset: (offset < F.col("target")) & (F.col("size") > 0),
    )
    areas = F.transform(
        sampled_offsets, lambda x: x / F.col("target") * F.element_at("areas", -1)
    )
    positions = F.transform(areas, _invert_schedule_integral).alias("positions")
    return (
        bucketed.join(slice_offsets, ["source_key", "slice"], "left")
        .withColumn("middle", midpoint)
        .select("row", "size", "source_size", "target", positions)
    )


def training_order(plan: DataFrame, with_skipped: bool = False) -> DataFrame:
    """Explode a plan to one row per document and sampled ``epoch``, range-sorted by ``position``.

    With ``with_skipped``, unsampled rows come last, with null ``epoch`` and ``position``.
    """
    explode_fn = F.posexplode_outer if with_skipped else F.posexplode
    exploded = plan.select("*", explode_fn("positions").alias("epoch", "position"))
    return exploded.orderBy(F.asc_nulls_last("position"), "row.doc_id", "size")


def mix_sources(docs: DataFrame, schedules: DataFrame, **options) -> DataFrame:
    """Sample and order the input rows according to :func:`plan_curriculum`, columns unchanged."""
    return training_order(plan_curriculum(docs, schedules, **options)).select("row.*")
