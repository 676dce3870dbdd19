"""Incremental loads of the dated inbox files into the two fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, struct, to_json, when

from nightledger.functions.amounts import total
from nightledger.functions.times import day, day_of
from nightledger.model import SCHEMAS, TRANSACTION_COLUMNS, TRANSACTION_VALUE_COLUMNS
from nightledger.operators.facts import (
    new_blacklist_entries,
    new_transactions,
    split_possible_duplicates,
)
from nightledger.operators.joins import union_all
from nightledger.session import run_concurrently, materialize
from nightledger.sources.inbox import (
    BLACKLIST_FILES,
    TRANSACTION_FILES,
    FileKind,
    pending_dates,
    read_pending_rows,
    record_consumed,
    read_rows_for_dates,
)
from nightledger.sources.parsing import parse_blacklist, stage_transactions
from nightledger.sources.summaries import keep_summary
from nightledger.sources.warehouse import Location, Step, Warehouse, table_path


def merge_blacklist(step: Step, dates: Sequence[date]) -> None:
    """Append new passports from the sheets for ``dates`` and quarantine invalid rows."""
    parsed = parse_blacklist(read_rows_for_dates(step, BLACKLIST_FILES, dates))
    new_rows = new_blacklist_entries(parsed.good, step.read("fact_blacklist"))
    step.append("fact_blacklist", new_rows)
    step.append("quarantine", parsed.rejected)


def merge_transactions(step: Step, dates: Sequence[date]) -> None:
    """Append new transactions from the files for ``dates`` and quarantine invalid lines.

    Each file's rows are written to separate partitions, so that its load can be rolled back.
    """
    staged = stage_transactions(read_rows_for_dates(step, TRANSACTION_FILES, dates))
    step.append("quarantine", staged.rejected)
    new_rows = new_transactions(staged.good, step.read("fact_transactions"))
    step.append(
        "fact_transactions", new_rows, "file_date" if len(dates) > 1 else None, dates
    )


def merge_pending(step: Step, kind: FileKind) -> list[date]:
    """Merge all pending files of a kind, record them as consumed and return their dates."""
    merge = {BLACKLIST_FILES: merge_blacklist, TRANSACTION_FILES: merge_transactions}[
        kind
    ]
    if dates := pending_dates(step, kind):
        merge(step, dates)
        record_consumed(step, dates, kind)
    return dates


def load_blacklist(spark: SparkSession, location: Location) -> DataFrame:
    """Merge all pending blacklist sheets, oldest first, and return the full blacklist.

    The load is insert-only: new passports are added and existing rows are never updated.
    """
    warehouse = Warehouse.open(spark, location)
    with warehouse.step() as step:
        merge_pending(step, BLACKLIST_FILES)
    return warehouse.read("fact_blacklist")


def load_transactions(spark: SparkSession, location: Location) -> DataFrame:
    """Merge all pending transaction files, oldest first, and return the full fact table.

    The load is insert-only: new ids are added and existing rows are never rewritten.
    """
    warehouse = Warehouse.open(spark, location)
    with warehouse.step() as step:
        merge_pending(step, TRANSACTION_FILES)
    return warehouse.read("fact_transactions")


def upsert_transaction_corrections(
    spark: SparkSession, location: Location
) -> DataFrame:
    """Write one row per transaction id, overriding existing values with the latest incoming row.

    ``outcome`` is ``inserted``, ``updated`` or ``kept``. Existing rows are deduplicated by id,
    keeping the row whose values sort highest. Invalid lines and rows without an id are quarantined
    in ``correction_rejects``. The job reads each file once, whether or not a load has consumed it,
    and persists its lines.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.declare(correction_rejects=SCHEMAS["quarantine"])
    dates = pending_dates(warehouse, TRANSACTION_FILES, ledger="corrected_files")
    staged = stage_transactions(
        read_rows_for_dates(warehouse, TRANSACTION_FILES, dates), require_id=True
    )
    facts = warehouse.read("fact_transactions")
    has_id = col("transaction_id").isNotNull()
    missing_id_rejects = facts.filter(~has_id).select(
        lit("missing_id").alias("reason"),
        to_json(struct(*TRANSACTION_VALUE_COLUMNS)).alias("content"),
    )
    previous_rejects = warehouse.read("correction_rejects").filter(
        "file_name IS NOT NULL"
    )
    with warehouse.step() as step:
        rejects = union_all([previous_rejects, staged.rejected, missing_id_rejects])
        step.replace("correction_rejects", rejects)
        record_consumed(step, dates, TRANSACTION_FILES, ledger="corrected_files")
        step.append("correction_lines", staged.good)
        is_withdrawn = col("file_date").isin(list(step.days("withdrawn_files")))
        incoming = step.read("correction_lines").filter(~is_withdrawn)
        step.replace(
            "corrected_transactions", _get_corrections(facts.filter(has_id), incoming)
        )
    return warehouse.read("corrected_transactions")


def restate_daily_totals(spark: SparkSession, location: Location) -> DataFrame:
    """Update totals per day and operation type, restating days with late-arriving rows.

    Each loaded row is aggregated once into ``loaded_daily_totals``. New rows from pending files are
    then added, oldest file first, so the job can run before or after those files are loaded.
    """
    warehouse = Warehouse.open(spark, location)
    facts = warehouse.read("fact_transactions")
    pending = read_pending_rows(warehouse, TRANSACTION_FILES)

    def update_totals(totals: DataFrame | None, loaded: DataFrame) -> DataFrame:
        is_preexisting = input_file_name().contains(table_path("", "fact_transactions"))
        delta = _aggregate_daily_totals(
            _to_totals_rows(loaded, added=(~is_preexisting).cast("int"))
        )
        return (
            delta
            if totals is None
            else _aggregate_daily_totals(totals.unionByName(delta))
        )

    def aggregate_pending_files() -> DataFrame:
        new_rows = new_transactions(stage_transactions(pending).good, facts)
        return materialize(
            _aggregate_daily_totals(
                _to_totals_rows(new_rows, added=lit(1)), "file_date"
            )
        )

    totals, pending_totals, dates = run_concurrently(
        spark,
        partial(keep_summary, warehouse, "loaded_daily_totals", update_totals),
        aggregate_pending_files,
        partial(pending_dates, warehouse, TRANSACTION_FILES),
    )
    with warehouse.step() as step:
        step.replace("daily_totals", totals)
        for file_date in dates:
            delta = pending_totals.filter(col("file_date") == day(file_date)).drop(
                "file_date"
            )
            step.replace(
                "daily_totals",
                _aggregate_daily_totals(step.read("daily_totals").unionByName(delta)),
            )
    return warehouse.read("daily_totals")


def _get_corrections(facts: DataFrame, incoming: DataFrame) -> DataFrame:
    values = struct(*TRANSACTION_VALUE_COLUMNS)
    # After the union, a null file_date identifies the existing fact rows.
    unique_rows, possible_duplicates = split_possible_duplicates(
        union_all([facts, incoming])
    )
    passthrough_rows = unique_rows.selectExpr(
        *TRANSACTION_COLUMNS, "if(file_date IS NULL, 'kept', 'inserted') AS outcome"
    )
    outcome = """CASE WHEN stored IS NULL THEN 'inserted'
        WHEN latest.values <> stored THEN 'updated' ELSE 'kept' END AS outcome"""
    return (
        possible_duplicates.groupBy("transaction_id")
        .agg(
            F.max(when(col("file_date").isNull(), values)).alias("stored"),
            F.max(struct("file_date", "line_no", values.alias("values"))).alias(
                "latest"
            ),
        )
        .selectExpr("transaction_id", "latest.values.*", outcome)
        .unionByName(passthrough_rows)
    )


def _to_totals_rows(transactions: DataFrame, added: Column) -> DataFrame:
    return transactions.filter(col("transaction_date").isNotNull()).withColumns(
        {"txn_day": day_of("transaction_date"), "transactions": lit(1), "added": added}
    )


def _aggregate_daily_totals(totals: DataFrame, *extra_keys: str) -> DataFrame:
    return totals.groupBy(*extra_keys, "txn_day", "oper_type").agg(
        F.sum("transactions").alias("transactions"),
        total().alias("amount"),
        F.sum("added").alias("added"),
    )
