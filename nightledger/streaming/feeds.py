"""Sources for streaming jobs: an append-only table, a landing directory or any other stream."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nightledger.model import SCHEMAS
from nightledger.sources.files import collect_paths, read_text_files, read_workbooks
from nightledger.sources.inbox import FileKind
from nightledger.sources.warehouse import Warehouse

_TRANSACTION_BYTES_PER_BATCH = 256 * 2**30
_MAX_FILES_PER_BATCH = 1000


class Feed(NamedTuple):
    """A stream and, if it carries only references such as paths, a loader for each batch's rows."""

    stream: DataFrame
    fetch: Callable[[DataFrame], DataFrame] | None = None


def table_feed(warehouse: Warehouse, table: str, **options) -> Feed:
    """Stream a table's Parquet files as they appear in the data directory."""
    reader = warehouse.spark.readStream.schema(SCHEMAS[table]).options(**options)
    # Use a glob so the path can be either a single file or a directory.
    return Feed(reader.parquet(f"{warehouse.data_dir}/{{{table}.parquet}}"))


def transaction_feed(warehouse: Warehouse) -> Feed:
    """Stream transactions from the data directory, splitting any backlog into bounded batches."""
    return table_feed(
        warehouse, "fact_transactions", maxBytesPerTrigger=_TRANSACTION_BYTES_PER_BATCH
    )


def text_file_feed(spark: SparkSession, landing_dir: str) -> Feed:
    """Stream whole text files from a landing directory as ``inbox_lines`` rows."""
    return _delivery_feed(spark, landing_dir, "*.txt", read_text_files)


def workbook_feed(spark: SparkSession, landing_dir: str, kind: FileKind) -> Feed:
    """Stream whole workbooks of the given kind from a landing directory as ``inbox_sheets`` rows.

    The file source emits each path only once, so an incomplete upload fails its micro-batch and
    the next run retries that batch.
    """
    pattern = f"{kind.name}_{'[0-9]' * 8}.{kind.extension}"
    return _delivery_feed(
        spark, landing_dir, pattern, partial(read_workbooks, strict=True)
    )


def sheet_feed(warehouse: Warehouse, kind: FileKind, inbox: str | None) -> Feed:
    """Stream workbooks from the ``inbox`` directory if given, else the ``inbox_sheets`` table."""
    if inbox:
        return workbook_feed(warehouse.spark, inbox, kind)
    return table_feed(warehouse, "inbox_sheets")


def _delivery_feed(
    spark: SparkSession,
    landing_dir: str,
    pattern: str,
    read_files: Callable[..., DataFrame],
) -> Feed:
    """Stream only file paths, so each batch can read its files in splits and assign row numbers."""
    paths = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .load(
            landing_dir, pathGlobFilter=pattern, maxFilesPerTrigger=_MAX_FILES_PER_BATCH
        )
        .select("path")
    )
    return Feed(paths, lambda batch_df: read_files(spark, *collect_paths(batch_df)))
