"""Incremental summaries of the transaction fact table that process each data file once."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.sources.files import escape_glob
from nightledger.sources.warehouse import Warehouse

_FACT_TABLE = "fact_transactions"


def keep_summary(
    warehouse: Warehouse,
    table: str,
    fold: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> DataFrame:
    """Refresh and return a summary table, picking up new transactions loaded by any job.

    ``fold`` receives the stored summary and the unprocessed transactions. On the first run, or
    after rows have been removed, it receives ``None`` and all transactions for a full rebuild.
    """
    facts = warehouse.read(_FACT_TABLE)
    ledger = f"{table}_files"
    warehouse.declare(**{ledger: "path string"})
    current = set(facts.inputFiles())
    processed = {row.path for row in warehouse.read(ledger).collect()}
    if not processed or not processed <= current:
        summary = fold(None, facts)
    elif new_paths := [
        escape_glob(unquote(path)) for path in sorted(current - processed)
    ]:
        summary = fold(
            warehouse.read(table), warehouse.read_folders(_FACT_TABLE, new_paths)
        )
    else:
        return warehouse.read(table)
    paths = pa.table({"path": pa.array(sorted(current), pa.string())})
    with warehouse.step() as step:
        step.replace(table, summary)
        step.replace(ledger, warehouse.spark.createDataFrame(paths).coalesce(1))
    return warehouse.read(table)
