"""Window operations over time-ordered rows that never sort an entire hot key in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    lead,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from nightledger.functions.times import seconds_interval, time_bucket
from nightledger.operators.slices import SLICE_COLUMN, DEFAULT_SLICE_ID, TimeSlices

_SLICE_EDGES = -1


def match_neighbours(
    df: DataFrame,
    slices: TimeSlices,
    key: str,
    order_by: Sequence[str],
    neighbours: Mapping[str, tuple[str, int]],
    condition: Column,
) -> DataFrame:
    """Add lag/lead columns, then filter the rows by ``condition``.

    Each key's rows are sorted by ``order_by`` (time column first), ascending with nulls last.
    ``neighbours`` maps each new column to a source column and an offset: -1 is the previous row.

    Lag/lead values are first computed within each slice. Only the few rows at a hot key's slice
    boundaries are then shuffled to one task, to resolve neighbours in other slices.
    """
    # Card numbers share long prefixes, so sorting by their hash first is much faster.
    slice_window = Window.partitionBy("_hash", key, SLICE_COLUMN).orderBy(
        *map(asc_nulls_last, order_by)
    )
    neighbour_cols = {
        name: lead(*spec).over(slice_window) for name, spec in neighbours.items()
    }
    sliced = slices.assign_in_order(df, key, order_by).withColumn(
        "_hash", xxhash64(key, SLICE_COLUMN)
    )
    if not slices.any_hot:
        return (
            sliced.withColumns(neighbour_cols)
            .filter(condition)
            .drop(SLICE_COLUMN, "_hash")
        )

    max_offset = max(abs(offset) for _, offset in neighbours.values())
    position_cols = {
        "_before": row_number().over(slice_window) - 1,
        "_after": sum(
            lead(lit(1), i, 0).over(slice_window) for i in range(1, max_offset + 1)
        ),
    }
    is_boundary = (col(SLICE_COLUMN) != DEFAULT_SLICE_ID) & (
        least("_before", "_after") < max_offset
    )
    group_id = when(is_boundary, _SLICE_EDGES).otherwise(col(SLICE_COLUMN))
    boundary_window = Window.partitionBy(key, "_group").orderBy(SLICE_COLUMN, "_before")

    def resolve_neighbour(name: str, source_col: str, offset: int) -> Column:
        in_other_slice = is_boundary & (
            col("_before" if offset < 0 else "_after") < abs(offset)
        )
        return when(
            in_other_slice, lead(source_col, offset).over(boundary_window)
        ).otherwise(col(name))

    return (
        sliced.withColumns(neighbour_cols | position_cols)
        .filter(is_boundary | condition)
        .withColumn("_group", group_id)
        .withColumns(
            {name: resolve_neighbour(name, *spec) for name, spec in neighbours.items()}
        )
        .filter(condition)
        .drop(SLICE_COLUMN, "_hash", "_group", *position_cols)
    )


def with_earlier_max(
    df: DataFrame,
    slices: TimeSlices,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of ``value`` over the preceding rows with the same keys.

    ``slices`` partitions the first key by the first ``order_by`` column. The maximum of all
    preceding slices is carried forward into each slice.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    sliced = slices.assign(df, keys[0], order_by[0])
    frame = (Window.unboundedPreceding, -1)
    local_max = F.max(value).over(
        Window.partitionBy(slice_keys).orderBy(*order_by).rowsBetween(*frame)
    )
    if not slices.any_hot:
        return sliced.withColumn(output_col, local_max).drop(SLICE_COLUMN)

    preceding_slices = (
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(*frame)
    )
    carried_max = (
        sliced.filter(col(SLICE_COLUMN) != DEFAULT_SLICE_ID)
        .groupBy(slice_keys)
        .agg(F.max(value).alias("_greatest"))
        .select(
            *slice_keys, F.max("_greatest").over(preceding_slices).alias("_carried")
        )
    )
    return (
        sliced.join(carried_max, slice_keys, "left")
        .withColumn(output_col, greatest(local_max, "_carried"))
        .drop(SLICE_COLUMN, "_carried")
    )


def session_bucket(time_col: str, gap: int) -> Column:
    """Bucket time into ``gap``-second intervals. A key's rows in one bucket share a session.

    The number of buckets per key is bounded by the time range, regardless of its row count.
    """
    return time_bucket(time_col, gap).alias("bucket")


def with_session_start(
    stretches: DataFrame, key: str, first: str, last: str, gap: int
) -> DataFrame:
    """Add ``session_start``, starting a new session after more than ``gap`` seconds of inactivity.

    Each row is a time interval from ``first`` to ``last``. Rows of potentially hot keys must be
    pre-aggregated by the ``session_bucket`` of their start time.
    """
    window = Window.partitionBy(key).orderBy(first)
    prev_end = F.max(last).over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_start = when(col(first) <= prev_end + seconds_interval(gap), None).otherwise(
        col(first)
    )
    with_starts = stretches.withColumn("session_start", new_start)
    return with_starts.withColumn("session_start", F.max("session_start").over(window))


def merge_overlapping_periods(
    periods: DataFrame, slices: TimeSlices, keys: Sequence[str]
) -> DataFrame:
    """Merge inclusive [``start``, ``end``] periods that overlap or are at most a second apart."""
    order_by = ["start", "end"]
    deduped = periods.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    with_prev_end = with_earlier_max(
        deduped, slices, keys, order_by, col("end"), "_reach"
    )
    is_continuation = col("start") <= col("_reach") + seconds_interval(1)
    new_start = when(is_continuation, None).otherwise(col("start"))
    return (
        with_earlier_max(
            with_prev_end, slices, keys, order_by, new_start, "_earlier_start"
        )
        .groupBy(*keys, coalesce(new_start, "_earlier_start").alias("start"))
        .agg(F.max("end").alias("end"))
    )
