"""Recovery drills that simulate a mid-run crash and a late-arriving file on real tables."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from nightledger.functions.times import day
from nightledger.functions.versions import is_tombstone, is_open
from nightledger.model import ACCOUNTS, STORED_TABLES
from nightledger.operators.joins import union_all
from nightledger.plans.intake import land_complete_nights
from nightledger.plans.nightly import nightly_run
from nightledger.plans.refreshes import refresh_step_name
from nightledger.schedule import DEFAULT_FILE_DATE
from nightledger.sources.inbox import parse_file_date
from nightledger.sources.warehouse import Location, Step, Warehouse

DEFAULT_FIRST_RUN_UNTIL = date(2024, 3, 3)
DEFAULT_LATE_FILE = "terminals_02032024.xlsx"


class PlannedStop(Exception):
    """Raised to simulate a crash during a drill."""


def nightly_restart(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Inject a crash into the nightly run, rerun it twice and return the table row counts.

    The crash occurs after the new account history is written but before its watermark is. Each
    rerun sees only persisted state. The counts must match those of an uninterrupted run.
    """
    warehouse = Warehouse.open(spark, location)

    def crash_before_account_watermark(step: Step, table: str) -> None:
        if (
            step.name == refresh_step_name(ACCOUNTS, file_date)
            and table == "load_marks"
        ):
            step.wait(ACCOUNTS.history)
            raise PlannedStop(step.name)

    failing_warehouse = warehouse.reopened()
    failing_warehouse.before_write = crash_before_account_watermark
    with suppress(PlannedStop):
        nightly_run(spark, failing_warehouse, file_date)
    for _ in range(2):
        nightly_run(spark, warehouse.reopened(), file_date)
    return table_counts(spark, warehouse.reopened())


def inbox_consume_once(
    spark: SparkSession,
    location: Location,
    first_run_until: date = DEFAULT_FIRST_RUN_UNTIL,
    late_file: str = DEFAULT_LATE_FILE,
) -> DataFrame:
    """Ingest the inbox in three runs with one late-arriving file, and return the landing ledger.

    The first run sees the files up to ``first_run_until`` except ``late_file``; the others see
    all files. The second must ingest the delayed night and the third must be a no-op.
    """
    warehouse = Warehouse.open(spark, location)
    inbox = {table: warehouse.read(table) for table in ("inbox_lines", "inbox_sheets")}
    is_due = parse_file_date(r"\w+", r"\w+") <= day(first_run_until)
    is_on_time = is_due & (col("file_name") != late_file)
    initial_inbox = {table: df.filter(is_on_time) for table, df in inbox.items()}
    for run_no, visible_inbox in enumerate((initial_inbox, inbox, inbox), start=1):
        land_complete_nights(
            spark, warehouse.reopened().attach(**visible_inbox), run_no
        )
    return warehouse.reopened().read("landing_ledger")


def table_counts(spark: SparkSession, location: Location) -> DataFrame:
    """Count rows in the nightly run's tables, plus open rows and tombstones in history tables."""
    warehouse = Warehouse.open(spark, location)

    def count_rows(table: str) -> DataFrame:
        df = warehouse.read(table)
        counts = [lit(table).alias("table_name"), count("*").alias("row_count")]
        if "deleted_flg" in df.columns:
            counts.append(count_if(is_open()).alias("open_rows"))
            counts.append(count_if(is_tombstone()).alias("marker_rows"))
        return df.agg(*counts)

    return union_all(map(count_rows, [*STORED_TABLES, "fraud_report"]))
