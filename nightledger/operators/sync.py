"""Corrected SCD Type 2 logic: one new row per actual change, deletion or reinsertion.

Only a key's current version, its highest-precedence open row, is compared with the source, using
null-safe equality. Applying a source is therefore idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    element_at,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from nightledger.functions.times import OPEN_END, moment, seconds_interval
from nightledger.functions.versions import (
    TOMBSTONE_FLAG,
    VERSION_FLAG,
    is_open,
    is_version,
    precedence,
)
from nightledger.model import Dimension
from nightledger.operators.joins import lookup_join
from nightledger.operators.marks import changed_at


def get_current_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the current ``values``, ``effective_from`` and ``deleted_flg`` per non-null key."""
    values = struct(*(col("head")[name].alias(name) for name in dimension.attributes))
    return (
        history.filter(is_open() & col(dimension.key).isNotNull())
        .groupBy(dimension.key)
        .agg(F.max(precedence(dimension)).alias("head"))
        .select(
            dimension.key,
            values.alias("values"),
            "head.effective_from",
            "head.deleted_flg",
        )
    )


def changes_from_source(
    history: DataFrame, source: DataFrame, dimension: Dimension, run_time: datetime
) -> DataFrame:
    """Return the history rows to insert so that current versions match a full source extract.

    A version starts at its source timestamp, unless that is null or not after the start of the
    current version. In that case it starts at ``run_time``, as tombstones do.
    """
    source_rows = source.select(
        dimension.key,
        struct(*dimension.attributes).alias("incoming"),
        "create_dt",
        changed_at().alias("changed_at"),
    )
    incoming = col("incoming")
    existing = col("values")
    in_source = incoming.isNotNull()
    has_current_version = existing.isNotNull()
    source_time = when(has_current_version, col("changed_at")).otherwise(
        col("create_dt")
    )
    valid_source_time = when(source_time <= col("effective_from"), None).otherwise(
        source_time
    )
    return (
        source_rows.join(
            get_current_versions(history, dimension), dimension.key, "full"
        )
        .filter(~incoming.eqNullSafe(when(is_version(), existing)))
        .select(
            dimension.key,
            *_attributes(coalesce(incoming, existing), dimension),
            coalesce(valid_source_time, moment(run_time)).alias("effective_from"),
            moment(OPEN_END).alias("effective_to"),
            when(in_source, VERSION_FLAG)
            .otherwise(TOMBSTONE_FLAG)
            .alias("deleted_flg"),
        )
    )


def changes_from_snapshots(
    history: DataFrame,
    snapshots: DataFrame,
    dimension: Dimension,
    dates: Sequence[date],
) -> DataFrame:
    """Compute the history rows to insert for any number of full snapshots in a single pass.

    ``snapshots`` has one row per ``file_date`` and key. ``dates`` lists all snapshots, including
    empty ones, oldest first. A key's window holds at most its current version and one row per
    snapshot.
    """
    snapshot_times = array(*map(moment, dates)).cast("array<timestamp_ntz>")
    snapshot_index = array_position(
        snapshot_times, col("file_date").cast("timestamp_ntz")
    )
    active_versions = get_current_versions(history, dimension).filter(is_version())
    snapshot_rows = snapshots.select(
        dimension.key,
        struct(*dimension.attributes).alias("values"),
        snapshot_index.cast("int").alias("place"),
    ).unionByName(
        active_versions.select(dimension.key, "values", lit(0).alias("place"))
    )

    changes = diff_snapshots(snapshot_rows, dimension.key, len(dates))
    start = element_at(snapshot_times, col("place"))
    next_start = lead(start).over(Window.partitionBy(dimension.key).orderBy("place"))
    return changes.select(
        dimension.key,
        *_attributes(coalesce("new", "old"), dimension),
        start.alias("effective_from"),
        coalesce(next_start - seconds_interval(1), moment(OPEN_END)).alias(
            "effective_to"
        ),
        when(col("new").isNull(), TOMBSTONE_FLAG)
        .otherwise(VERSION_FLAG)
        .alias("deleted_flg"),
    )


def diff_snapshots(snapshot_rows: DataFrame, key: str, last_index: int) -> DataFrame:
    """Return the changes between consecutive snapshots as key, ``place``, ``old`` and ``new``.

    ``snapshot_rows`` holds each key's ``values`` at snapshot index ``place``, from 0 to
    ``last_index``. ``old`` is null for inserts and ``new`` is null for deletes.
    """
    window = Window.partitionBy(key).orderBy("place")
    index, values = col("place"), col("values")
    prev_values = when(lag(index).over(window) == index - 1, lag(values).over(window))
    next_index = lead(index, default=last_index + 1).over(window)
    upsert_event = struct(
        index.alias("place"), col("before").alias("old"), values.alias("new")
    )
    null_values = lit(None).alias("new")
    delete_event = struct((index + 1).alias("place"), values.alias("old"), null_values)
    return (
        snapshot_rows.withColumns(
            {"before": prev_values, "vanishes": next_index > index + 1}
        )
        .select(key, inline(array(upsert_event, when(col("vanishes"), delete_event))))
        .filter((index > 0) & ~col("old").eqNullSafe(col("new")))
    )


def apply_changes(
    history: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Append changes to a history, closing each key's open rows a second before its first change."""
    end_times = changes.groupBy(dimension.key).agg(
        (F.min("effective_from") - seconds_interval(1)).alias("end")
    )
    end = coalesce(when(is_open(), col("end")), "effective_to")
    closed = (
        lookup_join(history, end_times, dimension.key)
        .withColumn("effective_to", end)
        .drop("end")
    )
    return closed.unionByName(changes)


def _attributes(values: Column, dimension: Dimension) -> list[Column]:
    return [values[name].alias(name) for name in dimension.attributes]
