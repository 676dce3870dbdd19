"""Helpers for building small test tables. All names, numbers and documents in the tests are synthetic."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from nightledger.model import INPUT_TABLES, SCHEMAS, STORED_TABLES

OPEN_END = datetime(9999, 12, 31)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows) -> pa.Table:
    fields = [column.split(" ") for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows):
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or a table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input and stored tables to ``data_dir``; omitted tables are written empty."""
    for table in INPUT_TABLES | STORED_TABLES:
        append_table_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def append_table_file(data_dir: Path | str, table: str, rows) -> None:
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet part file."""
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    part_number = len(list(path.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[table], rows), path / f"part-{part_number}.parquet"
    )


def make_text_file_rows(file_name: str, *lines: str) -> list[tuple]:
    return [
        (file_name, line_no, line)
        for line_no, line in enumerate(("header", *lines), start=1)
    ]


def make_sheet_rows(file_name: str, *rows: list) -> list[tuple]:
    return [
        (file_name, row_no, cells)
        for row_no, cells in enumerate((["head", "er"], *rows), start=1)
    ]


def make_transaction(
    transaction_id,
    timestamp,
    amount="1.00",
    card="C1",
    kind="WITHDRAW",
    result="SUCCESS",
    terminal="T1",
) -> tuple:
    parsed_fields = (
        timestamp and parse_timestamp(timestamp),
        amount and Decimal(amount),
    )
    return (transaction_id, *parsed_fields, card, kind, result, terminal)


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
