"""Repair jobs: remove false deletions, back out a bad file and erase departed clients' PII."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from nightledger.functions.text import full_name
from nightledger.functions.times import moment
from nightledger.functions.versions import (
    TOMBSTONE_FLAG,
    is_tombstone,
    with_printable_end,
)
from nightledger.model import BANK_DIMENSIONS, CLIENTS, TRANSACTION_COLUMNS, Dimension
from nightledger.operators.facts import with_is_new
from nightledger.operators.joins import lookup_join, union_all
from nightledger.operators.sequences import match_neighbours
from nightledger.operators.slices import HOT_VERSIONS_THRESHOLD, TimeSlices
from nightledger.plans.fraud import ensure_report
from nightledger.plans.loads import load_transactions
from nightledger.plans.refreshes import read_next_sources, refresh_dimension
from nightledger.plans.syncs import compact_history, merge_source
from nightledger.schedule import DEFAULT_FILE_DATE, run_time_for
from nightledger.session import run_concurrently, materialize
from nightledger.sources.inbox import (
    TRANSACTION_FILES,
    MissingFilesError,
    record_consumed,
    read_rows_for_dates,
)
from nightledger.sources.parsing import parse_transactions
from nightledger.sources.warehouse import Location, Step, TableReader, Warehouse

DEFAULT_WRONG_FILE_DATE = date(2024, 3, 2)

_FACT_TABLE = "fact_transactions"
_ALL_HISTORY_COLUMNS = (
    "card_num",
    "account",
    "valid_to",
    "client",
    *CLIENTS.history_columns,
)
# The values that the report shows for an unknown client.
_ERASED_PII_VALUES = {"passport": None, "fio": "  ", "phone": None}


def repair_false_deletions(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Migrate to the corrected rules after two nightly runs; return the three repaired histories.

    Runs the nightly refresh for ``file_date`` and the next day (from the ``_next`` tables) unless
    it has already run. Then removes false tombstones and duplicates from each history and
    backfills the changes that the watermarks skipped. All three are replaced in one step.
    """
    warehouse = Warehouse.open(spark, location)
    initial_sources = {
        dimension.source: warehouse.read(dimension.source)
        for dimension in BANK_DIMENSIONS
    }
    sources_by_date = {
        file_date: initial_sources,
        file_date + timedelta(days=1): read_next_sources(warehouse),
    }
    for batch_date, sources in sources_by_date.items():
        with warehouse.reading(**sources):
            for dimension in BANK_DIMENSIONS:
                refresh_dimension(warehouse, dimension, batch_date)

    def repair_dimension(step: Step, dimension: Dimension) -> None:
        snapshots = {
            batch_date: sources[dimension.source]
            for batch_date, sources in sources_by_date.items()
        }
        history = remove_false_deletions(
            step.read(dimension.history), dimension, snapshots
        )
        step.replace(dimension.history, history)
        merge_source(step, dimension, max(sources_by_date))

    def repair_all(step: Step) -> None:
        run_concurrently(
            spark,
            *(
                partial(repair_dimension, step, dimension)
                for dimension in BANK_DIMENSIONS
            ),
        )

    with warehouse.reading(**sources_by_date[max(sources_by_date)]):
        warehouse.run_once(f"{max(sources_by_date)} histories repaired", repair_all)
    histories = union_all(
        warehouse.read(dimension.history).withColumn("history", lit(dimension.history))
        for dimension in BANK_DIMENSIONS
    )
    return with_printable_end(histories.select("history", *_ALL_HISTORY_COLUMNS))


def remove_false_deletions(
    history: DataFrame, dimension: Dimension, snapshots: Mapping[date, DataFrame]
) -> DataFrame:
    """Remove false tombstones from a history built by the nightly rules, then compact it.

    ``snapshots`` maps each file date to the source table as of that run. A run's tombstone is
    false if its key is in that snapshot. Valid tombstones inherit the previous version's attributes.
    """
    key, start_col = dimension.key, "effective_from"
    false_tombstones = union_all(
        snapshot.select(key, moment(run_time_for(batch_date)).alias(start_col))
        for batch_date, snapshot in snapshots.items()
    ).withColumn("deleted_flg", lit(TOMBSTONE_FLAG))
    valid_rows = materialize(
        lookup_join(history, false_tombstones, false_tombstones.columns, "left_anti")
    )
    compacted = compact_history(valid_rows, dimension).withColumn(
        "values", struct(*dimension.attributes)
    )
    slices = TimeSlices.measure(valid_rows, key, start_col, HOT_VERSIONS_THRESHOLD)
    values = coalesce(when(is_tombstone(), col("previous")), "values")
    return (
        match_neighbours(
            compacted, slices, key, [start_col], {"previous": ("values", -1)}, lit(True)
        )
        .withColumns({name: values[name] for name in dimension.attributes})
        .select(*dimension.history_columns)
    )


def back_out_transaction_file(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_WRONG_FILE_DATE
) -> DataFrame:
    """Load all pending files, then back the file for ``file_date`` out of the fact table.

    Deletes its rows and inserts the rows from later files that were skipped as duplicates of its
    IDs. No other stored row is rewritten. Returns each distinct row whose count changed, with
    ``rows_before`` and ``rows_after``; the result is empty if the file does not exist or was
    already backed out. Corrections, totals and summaries are updated on their next run; published
    findings and streamed tables are left unchanged.
    """
    warehouse = Warehouse.open(spark, location)
    load_transactions(spark, warehouse)
    removed, inserted = warehouse.read(_FACT_TABLE, [file_date]), warehouse.read(
        _FACT_TABLE, []
    )
    is_target_file = col("file_name") == TRANSACTION_FILES.file_name(file_date)
    is_loaded = (
        not warehouse.read("consumed_files", [file_date])
        .filter(is_target_file)
        .isEmpty()
    )
    if is_loaded and file_date not in warehouse.days("withdrawn_files"):
        with warehouse.step() as step:
            replacements = _find_replacement_lines(step, file_date, removed)
            step.replace_days(_FACT_TABLE, replacements, "file_date", [file_date])
            record_consumed(
                step, [file_date], TRANSACTION_FILES, ledger="withdrawn_files"
            )
            inserted = step.written(_FACT_TABLE)
    # All rows for an ID come from one file, so only null-ID rows can have unchanged duplicates.
    null_id_rows = warehouse.read(_FACT_TABLE).filter("transaction_id IS NULL")
    counted_dfs = (
        df.withColumns({"before": lit(before), "after": lit(after)})
        for df, before, after in (
            (removed, 1, 0),
            (inserted, 0, 1),
            (null_id_rows, 1, 1),
        )
    )
    return (
        union_all(counted_dfs)
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"))
        .filter("rows_before <> rows_after")
    )


def erase_departed_clients(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Erase departed clients' PII from the client history and fraud report; return the report.

    The report for ``file_date`` is written first if it is missing. It has no client IDs, so a row
    is erased if its passport, name and phone ever belonged to a departed client and never to a
    current one. The replaced folders still hold the data until they are deleted; the ``unused``
    command lists them.
    """
    warehouse = Warehouse.open(spark, location)
    ensure_report(warehouse, warehouse.read(_FACT_TABLE), file_date)
    current_clients = warehouse.read(CLIENTS.source).select(
        CLIENTS.key, lit(True).alias("remains")
    )
    history = lookup_join(
        warehouse.read(CLIENTS.history), current_clients.distinct(), CLIENTS.key
    )
    identity = struct(*_ERASED_PII_VALUES).alias("identity")
    identities_to_erase = materialize(
        history.withColumns({"passport": col("passport_num"), "fio": full_name()})
        .groupBy(identity)
        .agg((count("remains") == 0).alias("erase"))
        .filter("erase")
    )

    def redact_report(folders: list[str]) -> DataFrame:
        report = warehouse.read_folders("fraud_report", folders).select("*", identity)
        redactions = {
            name: when(col("erase"), placeholder).otherwise(col(name))
            for name, placeholder in _ERASED_PII_VALUES.items()
        }
        return (
            lookup_join(report, identities_to_erase, "identity")
            .withColumns(redactions)
            .drop("identity", "erase")
        )

    dated_folders = warehouse.folders("fraud_report", warehouse.days("fraud_report"))
    undated_folders = [
        folder
        for folder in warehouse.folders("fraud_report")
        if folder not in dated_folders
    ]
    redacted_attributes = {
        name: when(col("remains"), col(name)) for name in CLIENTS.attributes
    }
    with warehouse.step() as step:
        step.replace(
            CLIENTS.history, history.withColumns(redacted_attributes).drop("remains")
        )
        step.replace("fraud_report", redact_report(undated_folders))
        if dated_folders:
            step.append(
                "fraud_report", redact_report(dated_folders), by_day="report_dt"
            )
    return warehouse.read("fraud_report")


def _find_replacement_lines(
    tables: TableReader, file_date: date, removed: DataFrame
) -> DataFrame:
    """Return each removed ID's valid rows from the oldest file loaded with or after its own."""
    ledger_folders = tables.folders("consumed_files")
    folders_since_load = ledger_folders[
        ledger_folders.index(tables.folders("consumed_files", [file_date])[0]) :
    ]
    loaded_files = tables.read_folders("consumed_files", folders_since_load).collect()
    dates = {
        batch_date
        for name, batch_date in loaded_files
        if name == TRANSACTION_FILES.file_name(batch_date)
    }
    dates -= {file_date, *tables.days("withdrawn_files")}
    lines = read_rows_for_dates(tables, TRANSACTION_FILES, sorted(dates))
    if missing_dates := dates - {
        row.file_date for row in lines.select("file_date").distinct().collect()
    }:
        file_names = ", ".join(map(TRANSACTION_FILES.file_name, sorted(missing_dates)))
        raise MissingFilesError(
            f"needed again but missing from the inbox: {file_names}"
        )
    removed_ids = materialize(removed.select("transaction_id").distinct())
    candidates = lookup_join(
        parse_transactions(lines).good, removed_ids, "transaction_id", "left_semi"
    )
    return with_is_new(
        materialize(candidates), removed_ids.limit(0), "transaction_id"
    ).filter("is_new")
