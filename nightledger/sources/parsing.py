"""Parse dated inbox rows into typed records. Columns are mapped by position, never by header."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    size,
    split,
    struct,
    to_json,
    when,
)

from nightledger.functions.amounts import parse_amount
from nightledger.functions.text import get_cell
from nightledger.functions.times import parse_date, parse_timestamp
from nightledger.model import TERMINALS, TRANSACTION_COLUMNS
from nightledger.operators.joins import lookup_join
from nightledger.session import materialize

FIELD_SEPARATOR = ";"

# Null placeholders that spreadsheet exports write to empty cells.
MISSING_CELL_TEXTS = ("", "nan", "NaT", "None")


class ParseResult(NamedTuple):
    """Valid rows to load, and rejected rows in the ``quarantine`` table's schema."""

    good: DataFrame
    rejected: DataFrame


def parse_transactions(lines: DataFrame, require_id: bool = False) -> ParseResult:
    """Parse transaction lines, skipping headers and empty lines. Empty fields become null.

    Valid rows keep ``file_name``, ``line_no`` and ``file_date``. The rejection reason is the first
    failed check: ``field_count``, ``date``, ``amount`` or, with ``require_id``, ``missing_id``.
    """
    return _split_valid_and_rejected(_validate_lines(lines, require_id))


def stage_transactions(lines: DataFrame, require_id: bool = False) -> ParseResult:
    """Like ``parse_transactions``, but materialize the result so that reuse avoids re-parsing."""
    return _split_valid_and_rejected(materialize(_validate_lines(lines, require_id)))


def parse_blacklist(sheets: DataFrame) -> ParseResult:
    """Parse ``entry_dt`` and ``passport_num``, rejecting rows whose date is present but invalid."""
    raw_date = get_cell("cells", 0)
    df = sheets.filter(col("row_no") > 1).withColumns(
        {"entry_dt": parse_date(raw_date), "passport_num": get_cell("cells", 1)}
    )
    is_valid = raw_date.isNull() | col("entry_dt").isNotNull()
    return ParseResult(
        df.filter(is_valid).select("file_date", "passport_num", "entry_dt"),
        to_quarantine_rows(df.filter(~is_valid), "date"),
    )


def parse_terminals(sheets: DataFrame) -> ParseResult:
    """Parse snapshots into one row per ``file_date`` and id, with ``copies`` and ``conflicting``.

    Placeholder strings become null. Rows without an id are rejected. For duplicate ids, the last
    row is kept and the rest are rejected.
    """
    df = _extract_terminal_rows(sheets, MISSING_CELL_TEXTS)
    latest, superseded = _deduplicate_terminals(df)
    without_id = to_quarantine_rows(
        df.filter(col("terminal_id").isNull()), "missing_id"
    )
    return ParseResult(latest, superseded.unionByName(without_id))


def stage_terminals(sheets: DataFrame) -> ParseResult:
    """Deduplicate snapshots for the nightly rules, keeping ``nan`` strings and null-id rows."""
    df = _extract_terminal_rows(sheets, ("",))
    latest, superseded = _deduplicate_terminals(df)
    columns = ("file_date", *TERMINALS.columns)
    without_id = df.filter(col("terminal_id").isNull())
    return ParseResult(
        latest.select(*columns).unionByName(without_id.select(*columns)), superseded
    )


def _validate_lines(lines: DataFrame, require_id: bool) -> DataFrame:
    num_fields = len(TRANSACTION_COLUMNS)
    raw_fields = {
        name: get_cell("fields", index)
        for index, name in enumerate(TRANSACTION_COLUMNS)
    }
    parsed_fields = raw_fields | {
        "transaction_date": parse_timestamp(raw_fields["transaction_date"]),
        "amount": parse_amount(raw_fields["amount"]),
    }

    def is_malformed(name: str) -> Column:
        return col(name).isNull() & raw_fields[name].isNotNull()

    reason = (
        when(size("fields") != num_fields, "field_count")
        .when(is_malformed("transaction_date"), "date")
        .when(is_malformed("amount"), "amount")
        .when(lit(require_id) & col("transaction_id").isNull(), "missing_id")
    )
    # Exploding one-element arrays stops downstream filters from re-evaluating the split and casts.
    parsed_struct = struct(
        *(value.alias(name) for name, value in parsed_fields.items())
    )
    return (
        lines.filter("line_no > 1 AND line <> ''")
        .withColumn(
            "fields", explode(array(split("line", FIELD_SEPARATOR, num_fields + 1)))
        )
        .select("*", inline(array(parsed_struct)))
        .withColumn("reason", reason)
        .withColumn("content", expr("if(reason IS NULL, NULL, line)"))
        .drop("line", "fields")
    )


def _split_valid_and_rejected(validated: DataFrame) -> ParseResult:
    valid = validated.filter("reason IS NULL")
    rejected = validated.filter("reason IS NOT NULL")
    return ParseResult(
        valid.select("file_name", "line_no", "file_date", *TRANSACTION_COLUMNS),
        rejected.selectExpr("file_name", "line_no AS row_no", "reason", "content"),
    )


def _extract_terminal_rows(sheets: DataFrame, null_values: Sequence[str]) -> DataFrame:
    columns = {
        name: get_cell("cells", i, null_values)
        for i, name in enumerate(TERMINALS.columns)
    }
    return sheets.filter(col("row_no") > 1).withColumns(columns)


def _deduplicate_terminals(df: DataFrame) -> ParseResult:
    keys = ["file_date", "terminal_id"]
    attributes = struct(*TERMINALS.attributes)
    with_id = df.filter(col("terminal_id").isNotNull())
    terminals = with_id.groupBy(keys).agg(
        F.max("row_no").alias("last_row"),
        max_by(attributes, "row_no").alias("latest"),
        count("*").alias("copies"),
        (F.min(attributes) != F.max(attributes)).alias("conflicting"),
    )
    duplicates = terminals.filter(col("copies") > 1).select(*keys, "last_row")
    superseded = lookup_join(
        with_id, duplicates, keys, "inner", col("row_no") < col("last_row")
    )
    return ParseResult(
        terminals.select(*keys, "latest.*", "copies", "conflicting"),
        to_quarantine_rows(superseded, "superseded"),
    )


def to_quarantine_rows(df: DataFrame, reason: str) -> DataFrame:
    return df.select(
        "file_name",
        "row_no",
        lit(reason).alias("reason"),
        to_json("cells").alias("content"),
    )
