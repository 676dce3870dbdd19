"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_WORKING_FOLDERS: ContextVar[list[str]] = ContextVar("working_folders")


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect only performance."""
    builder = SparkSession.builder.appName("nightledger")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path below ``spark.checkpoint.dir``, the folder that all executors share."""
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _get_local_scratch_dir()
    return f"{base_dir.rstrip('/')}/nightledger/{sc.applicationId}/{purpose}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> str:
    """Return the scratch directory used in local mode when no checkpoint directory is set."""
    return Path(tempfile.mkdtemp(prefix="nightledger-")).as_uri()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    The result has no lineage, survives executor loss, and has a known size that Spark can use to
    choose a join strategy.
    """
    folder = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _MATERIALIZED_PATHS[materialized] = folder
    _WORKING_FOLDERS.get([]).append(folder)
    return materialized


def delete_materialized(df: DataFrame) -> None:
    """Delete the folder that ``materialize`` wrote for ``df``. Call only after its last read."""
    _delete_folder(df.sparkSession, _MATERIALIZED_PATHS.pop(df))


def run_with_scratch_cleanup(func: Callable[[], DataFrame]) -> DataFrame:
    """Call ``func``, which must return a materialized DataFrame, then delete the intermediate
    results that it materialized in this thread."""
    folders: list[str] = []
    token = _WORKING_FOLDERS.set(folders)
    try:
        result = func()
    finally:
        _WORKING_FOLDERS.reset(token)
    for folder in set(folders) - {_MATERIALIZED_PATHS[result]}:
        _delete_folder(result.sparkSession, folder)
    return result


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(own_folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
