"""Streaming ingestion from the ``inbox`` directory if given, otherwise from the inbox tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger.functions.versions import with_printable_end
from nightledger.model import SCHEMAS, TERMINALS
from nightledger.operators.facts import deduplicate_new_transactions
from nightledger.operators.sync import apply_changes, changes_from_snapshots
from nightledger.session import materialize
from nightledger.sources.inbox import TERMINAL_FILES, TRANSACTION_FILES, with_file_date
from nightledger.sources.parsing import parse_terminals, stage_transactions
from nightledger.sources.warehouse import Location, Step, Warehouse
from nightledger.streaming.feeds import sheet_feed, table_feed, text_file_feed
from nightledger.streaming.runner import collect_distinct_days, run_stream


def stream_load_transactions(
    spark: SparkSession, location: Location, inbox: str | None = None
) -> DataFrame:
    """Deduplicate and insert new transactions from incoming files, and return all inserted rows.

    Assumes files arrive complete and oldest first. The first valid line for each ID is kept,
    however late its duplicates arrive. Invalid lines and lines without an ID are quarantined.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.declare(
        streamed_transactions=f"{SCHEMAS['fact_transactions']}, file_date date"
    )

    def insert_transactions(step: Step, batch_df: DataFrame) -> None:
        active_lines = batch_df.join(
            step.read("withdrawn_files"), "file_name", "left_anti"
        )
        staged = stage_transactions(
            with_file_date(active_lines, TRANSACTION_FILES), require_id=True
        )
        step.append("quarantine", staged.rejected)
        new_transactions = deduplicate_new_transactions(
            staged.good, step.read("fact_transactions")
        )
        step.append("streamed_transactions", new_transactions)
        step.append(
            "fact_transactions",
            step.written("streamed_transactions"),
            by_day="file_date",
        )

    feed = (
        text_file_feed(spark, inbox) if inbox else table_feed(warehouse, "inbox_lines")
    )
    run_stream(warehouse, "load_transactions", feed, insert_transactions)
    return warehouse.read("streamed_transactions")


def stream_terminal_history(
    spark: SparkSession, location: Location, inbox: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 terminal history from scratch as snapshots arrive, and return it.

    Newer snapshots are merged incrementally. Late rows from an older snapshot trigger a full
    rebuild from all sheets received, so the result is independent of arrival order and batching.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.declare(streamed_terminals_hist=SCHEMAS[TERMINALS.history])

    def merge_snapshots(step: Step, batch_df: DataFrame) -> None:
        sheets = with_file_date(batch_df, TERMINAL_FILES)
        history = step.read("streamed_terminals_hist")
        snapshot_dates = collect_distinct_days(sheets, "file_date")
        applied_dates = step.days("streamed_terminal_sheets")
        if not snapshot_dates:
            return
        step.append("streamed_terminal_sheets", sheets, days=snapshot_dates)
        step.append("quarantine", parse_terminals(sheets).rejected)
        if applied_dates and min(snapshot_dates) <= max(applied_dates):
            sheets = step.read("streamed_terminal_sheets")
            history = history.limit(0)
            snapshot_dates |= applied_dates
        snapshots = parse_terminals(sheets).good
        changes = materialize(
            changes_from_snapshots(
                history, snapshots, TERMINALS, sorted(snapshot_dates)
            )
        )
        step.replace(
            "streamed_terminals_hist", apply_changes(history, changes, TERMINALS)
        )

    feed = sheet_feed(warehouse, TERMINAL_FILES, inbox)
    run_stream(warehouse, "terminal_history", feed, merge_snapshots)
    return with_printable_end(warehouse.read("streamed_terminals_hist"))
