"""Applies streaming micro-batches to the warehouse exactly once.

Late rows must never be dropped, so a watermark cannot be used to evict Spark-managed state. The
jobs instead keep their state in warehouse tables, partitioned by day where it grows with the
fact data, and each micro-batch reads and overwrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from nightledger.functions.times import day_of
from nightledger.sources.warehouse import Step, Warehouse, table_path
from nightledger.streaming.feeds import Feed, transaction_feed


def run_stream(
    warehouse: Warehouse,
    name: str,
    feed: Feed,
    process_batch: Callable[[Step, DataFrame], None],
) -> None:
    """Process all available micro-batches from the feed, one warehouse step each, then stop.

    Spark's checkpoint pins each batch's input; the journal records that its writes were committed.
    A batch that Spark replays after a restart is skipped if it was already committed.
    """
    step_name = f"stream {name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if not warehouse.has_finished(step_name, batch_id):
            with warehouse.step(step_name, batch_id) as step:
                process_batch(step, feed.fetch(batch_df) if feed.fetch else batch_df)

    (
        feed.stream.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def run_transaction_stream(
    warehouse: Warehouse,
    name: str,
    feed: Feed | None,
    process_batch: Callable[[Step, DataFrame], None],
) -> None:
    """Process micro-batches from ``feed``, defaulting to the warehouse's own transactions.

    The default reads the files in the data directory, then each subsequent load as one batch.
    """
    run_stream(warehouse, name, feed or transaction_feed(warehouse), process_batch)
    if feed:
        return
    table = "fact_transactions"
    initial_path = table_path(warehouse.data_dir, table)
    for path in warehouse.folders(table):
        step_name = f"stream {name} of {path.rpartition(f'/{table}/')[2]}"
        if path != initial_path and not warehouse.has_finished(step_name):
            warehouse.run_once(
                step_name, process_batch, warehouse.read_folders(table, [path])
            )


def save_batch_state(
    step: Step, table: str, batch_df: DataFrame
) -> tuple[DataFrame, set[date]]:
    """Save transactions as state for later batches; return the rows and their distinct dates."""
    step.append(table, batch_df, by_day="transaction_date")
    written_df = step.written(table)
    return written_df, collect_distinct_days(written_df, "transaction_date")


def read_batch_state(warehouse: Warehouse, table: str, days: set[date]) -> DataFrame:
    """Read transactions saved by earlier batches, scanning only the partitions for ``days``."""
    return warehouse.read(table, days)


def is_on_days(time_col: str, days: Iterable[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"date({time_col}) IN ({date_literals})" if date_literals else "false")


def collect_distinct_days(df: DataFrame, time_col: str) -> set[date]:
    """Collect the distinct calendar dates in ``time_col``."""
    return {row[0] for row in df.select(day_of(time_col)).distinct().collect()}


def shift_days(days: Iterable[date], *offsets: int) -> set[date]:
    """Return each date shifted by each day offset, omitting out-of-range results."""
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
