"""Read a landing directory of text files and Excel workbooks as the two inbox tables.

Files are never moved; the ledger of consumed files prevents them from being ingested twice.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import partial
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.model import SCHEMAS
from nightledger.operators.joins import lookup_join
from nightledger.session import materialize
from nightledger.sources.warehouse import Warehouse

_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_ROWS_PER_BATCH = 10_000
_SHEET_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("row_no", pa.int64()),
        ("cells", pa.list_(pa.string())),
    ]
)

# Excel stores dates as days since this epoch. These built-in number formats mark a cell as a date.
_EXCEL_EPOCH = datetime(1899, 12, 30)
_BUILT_IN_DATE_FORMATS = {"14", "15", "16", "17", "22"}


def attach_inbox(
    warehouse: Warehouse, folder: str, ledger: str = "consumed_files"
) -> Warehouse:
    """Attach the files in ``folder`` not yet in the ledger as the inbox tables for batch jobs."""
    spark = warehouse.spark
    files = (
        spark.read.format("binaryFile")
        .load(folder)
        .select("path", "_metadata.file_name")
    )
    paths = collect_paths(files.join(warehouse.read(ledger), "file_name", "left_anti"))
    for table, reader in (
        ("inbox_lines", read_text_files),
        ("inbox_sheets", read_workbooks),
    ):
        df = reader(spark, *paths) if paths else warehouse.read_folders(table, [])
        warehouse.attach(**{table: df})
    return warehouse


def collect_paths(files: DataFrame) -> list[str]:
    """Collect the ``path`` column as a list of glob-escaped paths."""
    return [escape_glob(row.path) for row in files.collect()]


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def read_text_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read ``.txt`` files from file or directory paths into the ``inbox_lines`` schema.

    Large files are read in parallel splits. ``line_no`` is the position within the split plus twice
    the split's byte offset, which preserves order and keeps the header at 1 without counting lines.
    """
    lines = materialize(
        spark.read.text(list(paths), pathGlobFilter="*.txt").selectExpr(
            "_metadata.file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )
    )
    split_starts = lines.groupBy("file_name", "split").agg(
        F.min("place").alias("first")
    )
    return lookup_join(
        lines, materialize(split_starts), ["file_name", "split"]
    ).selectExpr("file_name", "2 * split + place - first + 1 AS line_no", "line")


def read_workbooks(spark: SparkSession, *paths: str, strict: bool = False) -> DataFrame:
    """Read the first sheet of each ``.xlsx`` file into the ``inbox_sheets`` schema.

    Paths may be files or directories. Each workbook is read by a single task; the format limits a
    sheet to 1,048,576 rows. All cells are read as strings, with dates formatted as YYYY-MM-DD plus
    the time unless it is midnight. An incomplete workbook, such as a partial upload, yields no rows
    and is therefore treated as missing; with ``strict``, it raises an error.
    """
    workbooks = spark.read.format("binaryFile").load(
        list(paths), pathGlobFilter="*.xlsx"
    )
    contents = workbooks.select("_metadata.file_name", "content")
    parse_batches = partial(_parse_sheet_batches, strict=strict)
    return materialize(contents.mapInArrow(parse_batches, SCHEMAS["inbox_sheets"]))


def _parse_sheet_batches(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    def is_complete(workbook: dict) -> bool:
        is_zip = zipfile.is_zipfile(io.BytesIO(workbook["content"]))
        if strict and not is_zip:
            raise zipfile.BadZipFile(
                f"{workbook['file_name']} is not a complete workbook"
            )
        return is_zip

    rows = (
        {"file_name": workbook["file_name"], "row_no": row_no, "cells": cells}
        for batch in batches
        for workbook in batch.to_pylist()
        if is_complete(workbook)
        for row_no, cells in enumerate(_iter_sheet_rows(workbook["content"]), start=1)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _SHEET_SCHEMA)


def _iter_sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, xpath: str) -> list[ElementTree.Element]:
        if part not in archive.namelist():
            return []
        return ElementTree.fromstring(archive.read(part)).findall(xpath)

    shared_strings = [
        _extract_text(item) for item in find_elements("xl/sharedStrings.xml", "{*}si")
    ]
    date_formats = _BUILT_IN_DATE_FORMATS | {
        custom_format.get("numFmtId")
        for custom_format in find_elements("xl/styles.xml", "{*}numFmts/{*}numFmt")
        if "yy" in custom_format.get("formatCode").lower()
    }
    styles = find_elements("xl/styles.xml", "{*}cellXfs/{*}xf")
    format_ids = (style.get("numFmtId") for style in styles)
    date_styles = {
        str(i) for i, format_id in enumerate(format_ids) if format_id in date_formats
    }

    first_sheet = find_elements("xl/workbook.xml", "{*}sheets/{*}sheet")[0]
    rel_id = next(value for name, value in first_sheet.items() if name.endswith("}id"))
    target = find_elements("xl/_rels/workbook.xml.rels", f"*[@Id='{rel_id}']")[0].get(
        "Target"
    )
    sheet = archive.open(target[1:] if target.startswith("/") else f"xl/{target}")
    for _, element in ElementTree.iterparse(sheet):
        if element.tag.endswith("}row"):
            cells: list[str | None] = []
            for cell in element.findall("{*}c"):
                cells += [None] * (_get_column_index(cell) - len(cells))
                cells.append(_parse_cell_value(cell, shared_strings, date_styles))
            element.clear()
            if any(cells):
                yield cells


def _get_column_index(cell: ElementTree.Element) -> int:
    """Return the zero-based column index of a cell reference such as AB12, or -1 if absent."""
    letters = re.match("[A-Z]*", cell.get("r", ""))[0]
    return (
        sum(
            26**power * (ord(letter) - 64) for power, letter in enumerate(letters[::-1])
        )
        - 1
    )


def _extract_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in [*item.findall("{*}t"), *item.findall("{*}r/{*}t")]
    )


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str], date_styles: set[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v")
    if (inline_string := cell.find("{*}is")) is not None:
        return _extract_text(inline_string)
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "n" and cell.get("s") in date_styles:
        timestamp = _EXCEL_EPOCH + timedelta(seconds=round(float(value) * 86_400))
        return str(timestamp).removesuffix(" 00:00:00")
    return value or None
