"""The four SCD2 loads using the corrected rules in ``operators.sync``, and history compaction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from nightledger.functions.times import (
    INITIAL_WATERMARK,
    OPEN_END,
    moment,
    seconds_interval,
)
from nightledger.functions.versions import is_version, precedence, with_printable_end
from nightledger.model import ACCOUNTS, CARDS, CLIENTS, TERMINALS, Dimension
from nightledger.operators.sequences import match_neighbours
from nightledger.operators.slices import HOT_VERSIONS_THRESHOLD, TimeSlices
from nightledger.operators.sync import (
    apply_changes,
    changes_from_snapshots,
    changes_from_source,
)
from nightledger.schedule import DEFAULT_FILE_DATE, run_time_for
from nightledger.session import materialize
from nightledger.sources.inbox import (
    TERMINAL_FILES,
    pending_dates,
    record_consumed,
    read_rows_for_dates,
)
from nightledger.sources.parsing import parse_terminals
from nightledger.sources.snapshots import quarantine_late_snapshots
from nightledger.sources.warehouse import Location, Step, Warehouse


def merge_source(step: Step, dimension: Dimension, file_date: date) -> None:
    """Merge a dimension's full source table into its history."""
    history = step.read(dimension.history)
    source = step.read(dimension.source)
    changes = changes_from_source(history, source, dimension, run_time_for(file_date))
    _write_history_changes(step, dimension, changes, file_date)


def sync_accounts(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Merge changes, deletions and reinsertions into the account history and return it."""
    return _sync_and_read_history(Warehouse.open(spark, location), ACCOUNTS, file_date)


def sync_cards(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Merge changes, deletions and reinsertions into the card history and return it."""
    return _sync_and_read_history(Warehouse.open(spark, location), CARDS, file_date)


def sync_clients(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Merge changes, deletions and reinsertions into the client history and return it."""
    return _sync_and_read_history(Warehouse.open(spark, location), CLIENTS, file_date)


def sync_terminals(spark: SparkSession, location: Location) -> DataFrame:
    """Merge the changes from all pending snapshots into the terminal history and return it.

    A snapshot that is older than one already applied is quarantined.
    """
    warehouse = Warehouse.open(spark, location)
    if pending := pending_dates(warehouse, TERMINAL_FILES):
        with warehouse.step() as step:
            if dates := quarantine_late_snapshots(step, pending):
                snapshots = parse_terminals(
                    read_rows_for_dates(step, TERMINAL_FILES, dates)
                )
                step.append("quarantine", snapshots.rejected)
                history = step.read(TERMINALS.history)
                changes = changes_from_snapshots(
                    history, snapshots.good, TERMINALS, dates
                )
                _write_history_changes(step, TERMINALS, changes, dates[-1])
            record_consumed(step, pending, TERMINAL_FILES)
    return with_printable_end(warehouse.read(TERMINALS.history))


def compact_client_history(spark: SparkSession, location: Location) -> DataFrame:
    """Overwrite the client history with the result of ``compact_history`` and return it."""
    warehouse = Warehouse.open(spark, location)
    history = compact_history(warehouse.read(CLIENTS.history), CLIENTS)
    return with_printable_end(warehouse.publish(CLIENTS.history, history))


def compact_history(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Compact each key's history into contiguous intervals that end in exactly one open row.

    Rows with the same key and start time are deduplicated by precedence. Unchanged versions and
    repeated tombstones are dropped, and each row ends one second before the next starts.
    """
    key = dimension.key
    order_cols = ["effective_from"]
    normalized = history.withColumn(
        "effective_from", coalesce("effective_from", moment(INITIAL_WATERMARK))
    )
    slices = TimeSlices.measure(
        normalized, key, "effective_from", HOT_VERSIONS_THRESHOLD
    )
    # All tombstones compare equal, regardless of their attribute values.
    state = struct("deleted_flg", when(is_version(), struct(*dimension.attributes)))
    deduplicated = (
        normalized.groupBy(key, "effective_from")
        .agg(F.max(precedence(dimension)).alias("row"))
        .select("row.*")
        .withColumn("state", state)
    )
    is_change = ~col("state").eqNullSafe(col("old_state"))
    changes = match_neighbours(
        deduplicated, slices, key, order_cols, {"old_state": ("state", -1)}, is_change
    )
    with_next_start = match_neighbours(
        changes,
        slices,
        key,
        order_cols,
        {"next_start": ("effective_from", 1)},
        lit(True),
    )
    effective_to = coalesce(col("next_start") - seconds_interval(1), moment(OPEN_END))
    return with_next_start.withColumn("effective_to", effective_to).select(
        *dimension.history_columns
    )


def _sync_and_read_history(
    warehouse: Warehouse, dimension: Dimension, file_date: date
) -> DataFrame:
    with warehouse.step() as step:
        merge_source(step, dimension, file_date)
    return with_printable_end(warehouse.read(dimension.history))


def _write_history_changes(
    step: Step, dimension: Dimension, changes: DataFrame, file_date: date
) -> None:
    # The change set is small and used twice. Materializing it avoids shuffling the history to join.
    history = apply_changes(
        step.read(dimension.history), materialize(changes), dimension
    )
    step.replace(dimension.history, history, days=[file_date])
