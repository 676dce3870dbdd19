"""Parse incoming file names and track which files are pending or consumed."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, when

from nightledger.operators.joins import union_all
from nightledger.sources.warehouse import Step, TableReader


class MissingFilesError(FileNotFoundError):
    """Raised when files required for a nightly load have not arrived."""


@dataclass(frozen=True)
class FileKind:
    """A type of daily file, named ``<name>_DDMMYYYY.<extension>``, and its inbox table."""

    name: str
    extension: str
    table: str

    def file_name(self, file_date: date) -> str:
        return f"{self.name}_{file_date:%d%m}{file_date.year:04d}.{self.extension}"


TRANSACTION_FILES = FileKind("transactions", "txt", "inbox_lines")
TERMINAL_FILES = FileKind("terminals", "xlsx", "inbox_sheets")
BLACKLIST_FILES = FileKind("passport_blacklist", "xlsx", "inbox_sheets")
FILE_KINDS = (TRANSACTION_FILES, TERMINAL_FILES, BLACKLIST_FILES)


def parse_file_date(name_pattern: str, extension_pattern: str) -> Column:
    """Parse the date in ``file_name``; null unless the full name matches and the date is valid."""
    pattern = (
        rf"\A(?:{name_pattern})_[0-9]{{4}}(?!0000)[0-9]{{4}}\.{extension_pattern}\z"
    )
    suffix = "substring_index(file_name, '_', -1)"
    date_parts = (
        f"substr({suffix}, 5, 4), substr({suffix}, 3, 2), substr({suffix}, 1, 2)"
    )
    file_date = expr(f"try_cast(concat_ws('-', {date_parts}) AS DATE)")
    return when(col("file_name").rlike(pattern), file_date)


def with_file_date(df: DataFrame, kind: FileKind) -> DataFrame:
    """Filter to validly named files of one kind and add ``file_date``. Header rows are kept."""
    # Exploding a one-element array stops downstream date filters from re-parsing the file name.
    return (
        df.filter(col("file_name").startswith(f"{kind.name}_"))
        .withColumn(
            "file_date", explode(array(parse_file_date(kind.name, kind.extension)))
        )
        .filter(col("file_date").isNotNull())
    )


def read_pending_rows(tables: TableReader, kind: FileKind) -> DataFrame:
    """Read the rows of all unconsumed files of one kind, with ``file_date``."""
    consumed = tables.read("consumed_files").select("file_name")
    return with_file_date(tables.read(kind.table), kind).join(
        consumed, "file_name", "left_anti"
    )


def read_rows_for_dates(
    tables: TableReader, kind: FileKind, dates: Sequence[date]
) -> DataFrame:
    """Read the rows of one file kind for the given dates, with ``file_date``."""
    file_filter = col("file_name").isin(
        [kind.file_name(file_date) for file_date in dates]
    )
    return with_file_date(tables.read(kind.table).filter(file_filter), kind)


def pending_dates(
    tables: TableReader, *kinds: FileKind, ledger: str = "consumed_files"
) -> list[date]:
    """Return the dates for which every given kind has a file not in the ledger, oldest first.

    Only valid file names are collected to the driver, so there is at most one row per kind and day.
    """
    files = union_all(
        with_file_date(tables.read(kind.table).select("file_name").distinct(), kind)
        for kind in kinds
    )
    pending = files.join(tables.read(ledger), "file_name", "left_anti")
    files_per_date = Counter(row.file_date for row in pending.collect())
    return sorted(
        file_date for file_date, count in files_per_date.items() if count == len(kinds)
    )


def complete_nights(tables: TableReader) -> dict[date, list[FileKind]]:
    """Map each date with all three files delivered to its unconsumed kinds, oldest first."""
    consumed = dict(tables.read("consumed_files").collect())
    delivered = union_all(
        with_file_date(tables.read(kind.table).select("file_name").distinct(), kind)
        for kind in FILE_KINDS
    )
    dates_by_file = consumed | dict(delivered.collect())
    return {
        file_date: [
            kind for kind in FILE_KINDS if kind.file_name(file_date) not in consumed
        ]
        for file_date in sorted(set(dates_by_file.values()))
        if all(kind.file_name(file_date) in dates_by_file for kind in FILE_KINDS)
    }


def require_files(
    tables: TableReader, file_date: date, *kinds: FileKind
) -> list[FileKind]:
    """Return the unconsumed kinds for a date; raise ``MissingFilesError`` if a file is missing."""
    expected = {kind.file_name(file_date): kind for kind in kinds}
    consumed_by_table = {kind.table: False for kind in kinds} | {"consumed_files": True}
    file_statuses = union_all(
        tables.read(table).selectExpr("file_name", f"{is_consumed} AS consumed")
        for table, is_consumed in consumed_by_table.items()
    )
    matched = file_statuses.filter(col("file_name").isin(*expected))
    is_consumed = dict(matched.groupBy("file_name").agg(F.max("consumed")).collect())
    if missing := expected.keys() - is_consumed.keys():
        raise MissingFilesError(f"missing from the inbox: {', '.join(sorted(missing))}")
    return [kind for name, kind in expected.items() if not is_consumed[name]]


def record_consumed(
    step: Step, dates: Sequence[date], *kinds: FileKind, ledger: str = "consumed_files"
) -> None:
    """Record files in the ledger so that later runs do not reload them."""
    entries = [
        f"('{kind.file_name(day)}', DATE '{day}')" for day in dates for kind in kinds
    ]
    if entries:
        df = step.spark.sql(
            f"VALUES {', '.join(entries)} AS consumed (file_name, file_date)"
        )
        step.append(ledger, df, days=dates)
