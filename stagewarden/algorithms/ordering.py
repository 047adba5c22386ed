"""Order-dependent operations per key that avoid sorting all of a key's rows in one task.

A regular window sends all rows of a key to one task. These functions first process slices of each
key, then sort only one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join, salt_bucket, union_by_name
from stagewarden.algorithms.lanes import plan_skew_buckets
from stagewarden.functions.times import HOUR, SECOND, floor_div
from stagewarden.storage.scratch import materialize

# Maps a column to ``F.sum``, ``F.min`` or ``F.max``: functions that support two-phase aggregation.
Aggregates = Mapping[str, Callable[[str], Column]]

POSITIONS_PER_SLICE = 1024

# Sorts before every microsecond timestamp in the years 1 to 9999, in either direction.
_MIN_TIME_SENTINEL = -(1 << 62)

# Number of slices that fit in each partition's ``monotonically_increasing_id`` range.
_SLICES_PER_PARTITION = (1 << 33) // POSITIONS_PER_SLICE


def _aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )


def _aggregate_preceding_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, aggregates: Aggregates
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}
    )


def aggregate_preceding_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    aggregates: Aggregates,
    block_slices: int | None = None,
) -> DataFrame:
    """For each key and ``_slice``, compute the aggregates over all preceding slices.

    Narrow slices can be almost as numerous as the rows. Set ``block_slices`` to process them in
    blocks of that size, so the per-key task only receives one row per block.
    """
    totals = _aggregate_by_keys(sliced, [*keys, "_slice"], aggregates)
    if not block_slices:
        return _aggregate_preceding_rows(totals, keys, "_slice", aggregates)
    totals = totals.withColumn("_block", floor_div(F.col("_slice"), block_slices))
    blocks = _aggregate_preceding_rows(
        _aggregate_by_keys(totals, [*keys, "_block"], aggregates),
        keys,
        "_block",
        aggregates,
    )
    prefix_aggs = _aggregate_preceding_rows(
        union_by_name([totals, blocks]), ["_block", *keys], "_slice", aggregates
    )
    return prefix_aggs.where("_slice IS NOT NULL").drop("_block")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: Aggregates,
    then_by: Sequence[str] = (),
    slice_width: int = HOUR,
    block_slices: int | None = None,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running aggregate within ``keys``.

    Rows are ordered by the integer ``position_col``, then by ``then_by``; tied rows share a window
    frame. Each slice of ``slice_width`` positions is initialized from
    :func:`aggregate_preceding_slices`. ``df`` is read twice.
    """
    sliced = df.withColumn("_slice", floor_div(F.col(position_col), slice_width))
    prefix_aggs = (
        aggregate_preceding_slices(sliced, keys, aggregates, block_slices)
        .dropna(how="all", subset=list(aggregates))
        .withColumn("_opening", F.lit(True))
    )
    # A prefix aggregate row has a null position, so it sorts first in its slice.
    window = Window.partitionBy("_slice", *keys).orderBy(position_col, *then_by)
    return (
        union_by_name([sliced, prefix_aggs])
        .withColumns(
            {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}
        )
        .where(F.isnull("_opening"))
        .drop("_slice", "_opening")
    )


def with_sorted_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Aggregates,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, but for any ``order_by`` columns, such as strings.

    Tied rows are accumulated one at a time. Range partitioning spreads even a single key evenly
    across tasks. The sorted rows are materialized so their positions are stable on task retries.
    """
    sorted_df = df.orderBy(*keys, *order_by).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    slice_args = POSITIONS_PER_SLICE, _SLICES_PER_PARTITION
    return with_running_aggregates(
        materialize(sorted_df), keys, "_place", aggregates, (), *slice_args
    ).drop("_place")


@dataclass(frozen=True, eq=False)
class AsOfEvents:
    """The right side of an as-of join. ``strict`` excludes events with an equal timestamp."""

    rows: DataFrame
    time: str
    strict: bool = False


def as_of_join(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    forward: bool = False,
    **sources: AsOfEvents,
) -> DataFrame:
    """Join each row to the nearest earlier event for its key, or the nearest later if ``forward``.

    Each keyword adds a struct column of that name with the event's time and its other columns, or
    null if there is no match. Timestamp ties resolve to the largest struct, or the smallest with
    ``forward``. Rows and events are unioned into one timeline, so no candidate pairs are generated.

    Rows per key are counted eagerly, and small keys use a regular window. Hot keys are split into
    one-second slices, so even a burst is spread across many tasks, and the slices are aggregated in
    hourly blocks. Rows with a null timestamp never match and get a separate slice for each input
    partition.
    """
    direction, nearest = (-1, F.min) if forward else (1, F.max)
    null_time_position = (
        _MIN_TIME_SENTINEL - F.spark_partition_id().cast("long") * SECOND
    )
    left_position = F.coalesce(F.unix_micros(time_col) * direction, null_time_position)
    timeline = [df.withColumns({"_position": left_position, "_asks": F.lit(True)})]
    for name, events in sources.items():
        value_cols = [
            column
            for column in events.rows.columns
            if column not in (*keys, events.time)
        ]
        event_position = F.unix_micros(events.time) * direction + int(events.strict)
        timeline.append(
            events.rows.where(F.isnotnull(events.time)).select(
                *keys,
                event_position.alias("_position"),
                F.struct(events.time, *value_cols).alias(name),
            )
        )
    merged = union_by_name(timeline)
    key_hash = F.hash(*keys)
    _, hot_hashes = plan_skew_buckets(merged.select(key_hash.alias("_group")), "_group")
    is_hot = key_hash.isin(hot_hashes)
    window = Window.partitionBy(*keys).orderBy("_position")
    parts = [
        merged.where(~is_hot).withColumns({c: nearest(c).over(window) for c in sources})
    ]
    if hot_hashes:
        aggregates = dict.fromkeys(sources, nearest)
        slice_args = (SECOND, HOUR // SECOND)
        parts.append(
            with_running_aggregates(
                merged.where(is_hot), keys, "_position", aggregates, (), *slice_args
            )
        )
    return union_by_name(parts).where("_asks").drop("_position", "_asks")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, slice_width: int = HOUR
) -> DataFrame:
    """Compute the exact ``median`` of a non-null integer column for each key.

    For an even row count, the two middle values are averaged. Spark's built-in exact median is
    avoided because it holds all distinct values of a key in one task's memory.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_n"))
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    cumulative = with_running_aggregates(
        counts.withColumn("_upto", F.col("_n")),
        keys,
        value_col,
        {"_upto": F.sum},
        (),
        slice_width,
    )
    return (
        skew_join(cumulative, totals, keys)
        .where("_total BETWEEN 2 * (_upto - _n) AND 2 * _upto")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: Aggregates,
    constant_cols: Sequence[str] = (),
    slice_width: int = POSITIONS_PER_SLICE,
) -> DataFrame:
    """Return one row per key and maximal run of consecutive positions (gaps and islands).

    Each run spans ``run_start`` to ``run_end``. Positions must be unique within a key. A run also
    ends when any column in ``constant_cols`` changes.
    """
    runs = df.withColumns(
        {
            "run_start": F.col(position_col),
            "run_end": F.col(position_col),
            "_slice": floor_div(F.col(position_col), slice_width),
        }
    )
    run_aggregates = {"run_start": F.min, "run_end": F.max, **aggregates}
    for partition_cols in ([*keys, "_slice"], keys):
        window = Window.partitionBy(*partition_cols).orderBy(
            *constant_cols, "run_start"
        )
        cumulative_length = F.sum(F.col("run_end") - F.col("run_start") + 1).over(
            window
        )
        # The number of positions skipped so far is constant within a run and grows at every gap.
        runs = (
            runs.withColumn("_skipped", F.col("run_end") - cumulative_length)
            .groupBy(*partition_cols, *constant_cols, "_skipped")
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in run_aggregates.items()))
        )
    return runs.drop("_skipped")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    id_cols: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows for each key, with their 1-based rank in ``rank_col``.

    ``id_cols`` uniquely identify a row. They are used to break ties and to salt the key.
    """
    for partition_cols in ([*keys, salt_bucket(*id_cols)], keys):
        window = Window.partitionBy(*partition_cols).orderBy(order_by, *id_cols)
        df = df.withColumn(rank_col, F.row_number().over(window)).where(
            F.col(rank_col) <= limit
        )
    return df
