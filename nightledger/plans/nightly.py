"""Nightly pipeline that loads three files and three source tables and builds the fraud report."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from nightledger.model import BANK_DIMENSIONS, TERMINALS
from nightledger.plans.fraud import append_nightly_report
from nightledger.plans.loads import merge_blacklist, merge_transactions
from nightledger.plans.refreshes import read_next_sources, refresh_dimension
from nightledger.schedule import DEFAULT_FILE_DATE
from nightledger.sources.inbox import (
    BLACKLIST_FILES,
    FILE_KINDS,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    record_consumed,
    require_files,
)
from nightledger.sources.warehouse import Location, Warehouse


def nightly_run(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Load one nightly batch, append its fraud report over all transactions and return those rows.

    Nothing is written unless all three files are present. Each step is atomic and checkpointed,
    so calling again resumes an interrupted run and is a no-op for a completed one.
    """
    warehouse = Warehouse.open(spark, location)
    last_step = f"{file_date} files consumed"
    if not warehouse.has_finished(last_step):
        pending = require_files(warehouse, file_date, *FILE_KINDS)
        if BLACKLIST_FILES in pending:
            warehouse.run_once(f"{file_date} blacklist", merge_blacklist, [file_date])
        if TERMINAL_FILES in pending:
            refresh_dimension(warehouse, TERMINALS, file_date)
        if TRANSACTION_FILES in pending:
            warehouse.run_once(
                f"{file_date} transactions", merge_transactions, [file_date]
            )
        for dimension in BANK_DIMENSIONS:
            refresh_dimension(warehouse, dimension, file_date)
        warehouse.run_once(
            f"{file_date} nightly report", append_nightly_report, file_date
        )
        warehouse.run_once(last_step, record_consumed, [file_date], *pending)
    return warehouse.read("fraud_report", [file_date])


def nightly_first_run(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Bootstrap a warehouse from one night's files and the full source tables.

    Pre-existing facts, history tables and watermarks stored alongside the inputs are ignored.
    Returns the first report.
    """
    return nightly_run(
        spark, Warehouse.open(spark, location).without_adopted_tables(), file_date
    )


def nightly_second_run(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Run two consecutive nights and return each distinct report row with its count in ``copies``.

    The second run reads the ``_next`` source tables. It starts from the tables and watermarks
    written by the first, so it restages never-updated rows and duplicates the deletion markers.
    """
    warehouse = Warehouse.open(spark, location)
    nightly_run(spark, warehouse, file_date)
    with warehouse.reading(**read_next_sources(warehouse)):
        nightly_run(spark, warehouse, file_date + timedelta(days=1))
    report = warehouse.read("fraud_report")
    return report.groupBy(report.columns).agg(count("*").alias("copies"))
