"""Helpers for reading and joining document tables and preserving their passthrough columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct, xxhash64

from nightledger.session import materialize

# Assumes a few numeric columns per row, giving a broadcast hash table of tens of megabytes.
BROADCAST_ROWS = 500_000

_WORKING_COLUMNS = ("doc_id", "text", "source")

# Clean up shuffle files as soon as a step is written, and send text to Python in small Arrow batches.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def materialize_low_footprint(rows: DataFrame) -> DataFrame:
    """Run ``materialize`` with temporary settings that reduce disk and memory usage.
    Settings already configured on the session are not overridden."""
    conf = rows.sparkSession.conf
    temporary_keys = [key for key in _LOW_FOOTPRINT_CONF if conf.get(key, None) is None]
    for key in temporary_keys:
        conf.set(key, _LOW_FOOTPRINT_CONF[key])
    try:
        return materialize(rows)
    finally:
        for key in temporary_keys:
            conf.unset(key)


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from literals in the JVM. ``schema`` has the form ``a: type, ...``."""
    values = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(f"array<struct<{schema}>>"))
    )


def document_key() -> Column:
    """Return the ``document`` join key, which handles null ids and ids shared by different texts."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a small table to avoid shuffling document text in a join. Assumes fixed-width rows."""
    return broadcast(df) if n_rows <= BROADCAST_ROWS else df


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except doc_id, text and source to avoid collisions with intermediate columns."""
    return docs.toDF(*_column_aliases(docs))


def restore_columns_with_results(
    rows: DataFrame, docs: DataFrame, *result_cols: str
) -> DataFrame:
    """Undo ``alias_passthrough_columns(docs)`` and append the result columns, replacing any input
    columns with the same name."""
    alias_pairs = zip(docs.columns, _column_aliases(docs))
    restored_cols = [
        col(alias).alias(name)
        for name, alias in alias_pairs
        if name.lower() not in result_cols
    ]
    return rows.select(*restored_cols, *result_cols)


def _column_aliases(docs: DataFrame) -> list[str]:
    return [
        name if name.lower() in _WORKING_COLUMNS else f"_aside_{index}"
        for index, name in enumerate(docs.columns)
    ]
