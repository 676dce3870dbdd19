"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMN_NAMES = (
    "document",
    "count",
    "key",
    "kind",
    "line",
    "tokens",
    "first",
    "lot",
    "spans",
    "a.b",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    letters = "ghijklmnopqrstuvwé"
    return ["".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(n_words)]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def perturb_words(words: list[str], *positions: int, mark: str = "edit") -> list[str]:
    return [
        word + mark if position in positions else word
        for position, word in enumerate(words)
    ]


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    lengths = [
        {"n_chars": None if row["text"] is None else len(row["text"])}
        for row in records
    ]
    return pa.Table.from_pylist(
        [row | length for row, length in zip(records, lengths)], DOCUMENTS_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with the colliding columns added."""
    extra_columns = [lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES]
    return (
        spark.createDataFrame(make_document_table(rows))
        .repartition(3)
        .select("*", *extra_columns)
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMN_NAMES)


def write_corpus(
    data_dir: Path, rows: Iterable[tuple], items: Iterable[tuple] = ()
) -> str:
    pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
    records = [dict(zip(BENCHMARK_SCHEMA.names, item)) for item in items]
    pq.write_table(
        pa.Table.from_pylist(records, BENCHMARK_SCHEMA), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
