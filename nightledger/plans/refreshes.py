"""Nightly loads of the four history tables and their watermarks, using ``operators.refresh``."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from nightledger.functions.times import moment
from nightledger.functions.versions import with_printable_end
from nightledger.model import (
    ACCOUNTS,
    BANK_DIMENSIONS,
    CARDS,
    CLIENTS,
    TERMINALS,
    Dimension,
)
from nightledger.operators.joins import union_all
from nightledger.operators.marks import (
    changed_at,
    changed_since,
    watermark_from_file,
    watermark_from_rows,
    read_watermarks,
    stored_watermark,
    upsert_watermarks,
)
from nightledger.operators.refresh import (
    RepeatedKeyError,
    refresh_history,
    require_unique_keys,
)
from nightledger.schedule import DEFAULT_FILE_DATE, run_time_for
from nightledger.session import run_concurrently
from nightledger.sources.inbox import (
    TERMINAL_FILES,
    pending_dates,
    require_files,
    read_rows_for_dates,
)
from nightledger.sources.parsing import stage_terminals
from nightledger.sources.snapshots import quarantine_late_snapshots
from nightledger.sources.warehouse import Location, Step, TableReader, Warehouse


def refresh_dimension(
    warehouse: Warehouse, dimension: Dimension, file_date: date
) -> None:
    """Refresh a history table and its watermark in a single step, at most once per file date.

    Duplicate keys in the staged source rows raise ``RepeatedKeyError`` before either is written.
    """
    refresh_fn = (
        _refresh_from_snapshot if dimension is TERMINALS else _refresh_from_source
    )
    warehouse.run_once(
        refresh_step_name(dimension, file_date), refresh_fn, dimension, file_date
    )


def refresh_step_name(dimension: Dimension, file_date: date) -> str:
    return f"{file_date} {dimension.name}"


def read_next_sources(tables: TableReader) -> dict[str, DataFrame]:
    """Return the next night's source tables, keyed by the table names the load reads."""
    return {
        dimension.source: tables.read(dimension.next_source)
        for dimension in BANK_DIMENSIONS
    }


def refresh_from_exports(
    warehouse: Warehouse,
    dimension: Dimension,
    exports: Iterable[DataFrame],
    file_date: date = DEFAULT_FILE_DATE,
) -> DataFrame:
    """Refresh a history table from the first source export with no duplicate staged keys.

    Returns one row per attempt, with the resulting history row count and watermark.
    """
    attempts = []
    for attempt_number, export in enumerate(exports, start=1):
        staged = export.filter(
            changed_since(read_watermarks(warehouse.read("load_marks"))[dimension])
        )
        try:
            with warehouse.reading(**{dimension.source: export}):
                refresh_dimension(warehouse, dimension, file_date)
            duplicate_key_count = 0
        except RepeatedKeyError as exc:
            duplicate_key_count = exc.repeated_keys
        attempts.append(
            staged.agg(count("*").alias("staged_rows")).select(
                lit(dimension.source_table).alias("source_table"),
                lit(attempt_number).alias("attempt"),
                lit(duplicate_key_count > 0).alias("refused"),
                "staged_rows",
                lit(duplicate_key_count).cast("long").alias("repeated_keys"),
                warehouse.read(dimension.history)
                .agg(count("*"))
                .scalar()
                .alias("history_rows"),
                stored_watermark(warehouse.read("load_marks"), dimension).alias(
                    "load_mark"
                ),
            )
        )
        if not duplicate_key_count:
            break
    return union_all(attempts)


def refresh_accounts(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Apply account changes since the watermark and return the account history."""
    return _refresh_and_read_history(
        Warehouse.open(spark, location), ACCOUNTS, file_date
    )


def refresh_cards(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Apply card changes since the watermark and return the card history."""
    return _refresh_and_read_history(Warehouse.open(spark, location), CARDS, file_date)


def refresh_clients(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Apply client changes since the watermark and return the client history."""
    return _refresh_and_read_history(
        Warehouse.open(spark, location), CLIENTS, file_date
    )


def refresh_terminals(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Apply the terminal snapshot for ``file_date`` and return the terminal history.

    A missing file is an error: treating it as an empty snapshot would delete every terminal.
    """
    warehouse = Warehouse.open(spark, location)
    if require_files(warehouse, file_date, TERMINAL_FILES):
        refresh_dimension(warehouse, TERMINALS, file_date)
    return with_printable_end(warehouse.read(TERMINALS.history))


def refresh_preview(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Dry-run a nightly refresh, counting the rows it would close and add per table and key.

    A truncated snapshot or an incorrect watermark shows up as a spike in deletion markers.
    """
    warehouse = Warehouse.open(spark, location)
    require_files(warehouse, file_date, TERMINAL_FILES)
    snapshot = stage_terminals(
        read_rows_for_dates(warehouse, TERMINAL_FILES, [file_date])
    ).good
    staged_dfs = {TERMINALS: _stage_snapshot(snapshot)} | {
        dimension: _stage_source_delta(
            _read_source_delta(warehouse, dimension, watermark)
        )
        for dimension, watermark in read_watermarks(
            warehouse.read("load_marks")
        ).items()
    }

    def preview_actions(dimension: Dimension) -> DataFrame:
        refreshed = _build_refreshed_history(
            warehouse, dimension, staged_dfs[dimension], file_date
        )
        return refreshed.filter("action <> 'kept'").select(
            lit(dimension.history).alias("history"),
            col(dimension.key).cast("string").alias("entity_key"),
            "action",
        )

    changes = union_all(map(preview_actions, staged_dfs))
    return changes.groupBy(changes.columns).agg(count("*").alias("history_rows"))


def replay_terminal_snapshots(spark: SparkSession, location: Location) -> DataFrame:
    """Apply a backlog of terminal snapshots in date order and return the terminal history.

    Each date is a separate step, so an interrupted replay resumes at the first unapplied snapshot.
    A snapshot that is older than one already applied is quarantined.
    """
    warehouse = Warehouse.open(spark, location)
    for file_date in pending_dates(warehouse, TERMINAL_FILES):
        refresh_dimension(warehouse, TERMINALS, file_date)
    return with_printable_end(warehouse.read(TERMINALS.history))


def extract_source_deltas(spark: SparkSession, location: Location) -> DataFrame:
    """Stage the source rows changed since their watermarks, along with their keys, and list them.

    Watermarks only track updates, so a row created after the latest update is flagged
    ``read_again``.
    """
    warehouse = Warehouse.open(spark, location)
    watermarks = read_watermarks(warehouse.read("load_marks"))
    with warehouse.step() as step:
        for dimension, watermark in watermarks.items():
            delta = _read_source_delta(warehouse, dimension, watermark)
            step.replace(_staging_table(dimension), delta)
            step.replace(
                f"{_staging_table(dimension)}_keys", delta.select(dimension.key)
            )

    def list_staged_changes(dimension: Dimension) -> DataFrame:
        staged = warehouse.read(_staging_table(dimension))
        next_watermark = coalesce(
            staged.agg(F.max("update_dt")).scalar(), moment(watermarks[dimension])
        )
        return staged.select(
            lit(dimension.source_table).alias("source_table"),
            col(dimension.key).cast("string").alias("source_key"),
            changed_at().alias("changed_at"),
            (changed_at() > next_watermark).alias("read_again"),
        )

    return union_all(map(list_staged_changes, BANK_DIMENSIONS))


def upsert_load_marks(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Advance all four watermarks as the nightly load would, and return them.

    The refresh jobs already do this. Running it standalone makes them skip any pending changes.
    """
    warehouse = Warehouse.open(spark, location)
    stored = warehouse.read("load_marks")
    candidates = [
        watermark_from_rows(
            _read_source_delta(warehouse, dimension, watermark), dimension
        )
        for dimension, watermark in read_watermarks(stored).items()
    ]
    candidates.append(watermark_from_file(spark, TERMINALS, file_date))
    return warehouse.publish(
        "load_marks", upsert_watermarks(stored, union_all(candidates))
    )


def _refresh_and_read_history(
    warehouse: Warehouse, dimension: Dimension, file_date: date
) -> DataFrame:
    refresh_dimension(warehouse, dimension, file_date)
    return with_printable_end(warehouse.read(dimension.history))


def _refresh_from_source(step: Step, dimension: Dimension, file_date: date) -> None:
    watermark = read_watermarks(step.read("load_marks"))[dimension]
    # Stage first so the history and watermark use the same rows even if the source changes.
    step.replace(
        _staging_table(dimension), _read_source_delta(step, dimension, watermark)
    )
    staged = step.read(_staging_table(dimension))
    # Build the refresh plan concurrently with the key uniqueness check.
    _, history = run_concurrently(
        step.spark,
        partial(require_unique_keys, staged, dimension),
        partial(
            _build_refreshed_history,
            step,
            dimension,
            _stage_source_delta(staged),
            file_date,
        ),
    )
    _write_history_and_watermark(
        step, dimension, history, watermark_from_rows(staged, dimension), file_date
    )


def _refresh_from_snapshot(step: Step, dimension: Dimension, file_date: date) -> None:
    if not quarantine_late_snapshots(step, [file_date]):
        return
    snapshot = stage_terminals(read_rows_for_dates(step, TERMINAL_FILES, [file_date]))
    step.replace(_staging_table(dimension), snapshot.good)
    step.append("quarantine", snapshot.rejected)
    staged = _stage_snapshot(step.read(_staging_table(dimension)))
    history = _build_refreshed_history(step, dimension, staged, file_date)
    _write_history_and_watermark(
        step,
        dimension,
        history,
        watermark_from_file(step.spark, dimension, file_date),
        file_date,
    )


def _build_refreshed_history(
    tables: TableReader, dimension: Dimension, staged: DataFrame, file_date: date
) -> DataFrame:
    history = tables.read(dimension.history)
    return refresh_history(history, staged, dimension, run_time_for(file_date))


def _write_history_and_watermark(
    step: Step,
    dimension: Dimension,
    history: DataFrame,
    watermark: DataFrame,
    file_date: date,
) -> None:
    step.replace(dimension.history, history.drop("action"), days=[file_date])
    step.replace("load_marks", upsert_watermarks(step.read("load_marks"), watermark))


def _read_source_delta(
    tables: TableReader, dimension: Dimension, watermark: datetime
) -> DataFrame:
    return tables.read(dimension.source).filter(changed_since(watermark))


def _stage_source_delta(delta: DataFrame) -> DataFrame:
    return delta.withColumns(
        {"created_at": col("create_dt"), "changed_at": changed_at()}
    )


def _stage_snapshot(snapshot: DataFrame) -> DataFrame:
    midnight = col("file_date").cast("timestamp_ntz")
    return snapshot.withColumns({"created_at": midnight, "changed_at": midnight})


def _staging_table(dimension: Dimension) -> str:
    return f"staged_{dimension.name}"
