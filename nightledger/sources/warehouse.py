"""Parquet tables updated through atomic multi-table transactions called steps.

Spark cannot overwrite a Parquet folder that it is reading, or update two folders atomically. Every
write therefore goes to a new folder, and a step commits by adding one journal entry that lists the
current folders of every table and the steps completed so far. A run that fails before committing
leaves only unreferenced folders. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightledger.functions.times import day_of
from nightledger.model import INPUT_TABLES, MAINTAINED_TABLES, SCHEMAS, STORED_TABLES
from nightledger.session import scratch_folder
from nightledger.sources.journal import Journal, qualify_path

_DAY_COLUMN = "_day"
_MAX_CONCURRENT_WRITES = 8
_MANAGED_FOLDER_PATTERN = re.compile("/[0-9a-f]{32}$")
# Cap rows per file: Spark assigns files to tasks by size, and the report's repeated rows compress
# to almost nothing.
_WRITE_OPTIONS = {"fraud_report": {"maxRecordsPerFile": "250000"}}

# Maps each of a table's folders to the days it is known to contain.
Folders = dict[str, list[str]]


class TableReader:
    """Read access to tables by name."""

    def __init__(
        self, spark: SparkSession, tables: dict, attached: dict[str, DataFrame]
    ):
        self.spark = spark
        self._tables = tables
        self._attached = attached

    def read(self, table: str, days: Iterable[date] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the folders that contain the given ``days``."""
        if table in self._attached:
            return self._attached[table]
        if table not in self._tables:
            raise LookupError(f"the warehouse has no table {table}")
        return self.read_folders(table, self.folders(table, days))

    def folders(self, table: str, days: Iterable[date] | None = None) -> list[str]:
        """List a table's folders in insertion order, optionally filtered by ``days``."""
        folders = self._tables[table]["folders"]
        return list(folders) if days is None else _get_folders_for_days(folders, days)

    def days(self, table: str) -> set[date]:
        """Return the days recorded in a table's metadata; empty if it was never written."""
        folders = self._tables[table]["folders"] if table in self._tables else {}
        return {
            date.fromisoformat(day)
            for folder_days in folders.values()
            for day in folder_days
        }

    def read_folders(self, table: str, folders: list[str]) -> DataFrame:
        """Read the given ``folders`` using the table's schema."""
        schema = self._tables[table]["schema"]
        if not folders:
            # limit(0) lets the optimizer see that the table is empty and eliminate joins with it.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)


class Warehouse(TableReader):
    """The tables as of the latest journal entry. Supports a single writer at a time.

    ``before_write`` is an optional hook called with the step and table name before every write.
    """

    def __init__(self, spark: SparkSession, root: str, entry: dict):
        super().__init__(spark, entry["tables"], {})
        self.root = root
        self.data_dir: str = entry["data_dir"]
        self.journal = Journal(spark, root)
        self.before_write: Callable[[Step, str], None] | None = None
        self._entry = entry
        self.declare(**MAINTAINED_TABLES)

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, data_dir: str, adopt: bool = True
    ) -> Warehouse:
        """Create a warehouse at ``root`` that reads its inputs from ``data_dir``.

        With ``adopt``, the facts, histories and load watermarks in ``data_dir`` become its initial
        state. They are read in place and never copied or modified.
        """
        journal = Journal(spark, root)
        if journal.latest():
            raise FileExistsError(f"{root} is a warehouse already")
        entry = _initial_journal_entry(qualify_path(spark, data_dir), adopt)
        journal.add(entry)
        return cls(spark, qualify_path(spark, root), entry)

    @classmethod
    def open(cls, spark: SparkSession, location: Location) -> Warehouse:
        """Open the warehouse at ``location``.

        A plain folder of ``<table>.parquet`` opens as a scratch warehouse, which starts from those
        tables and writes to a new directory under ``spark.checkpoint.dir``.
        """
        if isinstance(location, Warehouse):
            return location
        path = qualify_path(spark, location)
        if entry := Journal(spark, path).latest():
            return cls(spark, path, entry)
        return cls(
            spark,
            scratch_folder(spark, "warehouse"),
            _initial_journal_entry(path, adopt=True),
        )

    @property
    def version(self) -> int:
        """The number of committed steps."""
        return self._entry["number"]

    def reopened(self) -> Warehouse:
        """Reopen the warehouse from persisted state as a new run would, keeping attached inputs."""
        warehouse = Warehouse(
            self.spark, self.root, self.journal.latest() or self._entry
        )
        return warehouse.attach(**self._attached)

    def without_adopted_tables(self) -> Warehouse:
        """Reset the tables adopted from ``data_dir`` to empty, unless a step has been committed."""
        if self._entry["number"] == 0:
            self._tables.update(
                _initial_journal_entry(self.data_dir, adopt=False)["tables"]
            )
        return self

    def attach(self, **inputs: DataFrame) -> Warehouse:
        """Override input tables with DataFrames, for example from a database or landing folder."""
        unknown = inputs.keys() - INPUT_TABLES.keys()
        if unknown:
            raise ValueError(f"not input tables: {', '.join(sorted(unknown))}")
        self._attached.update(inputs)
        return self

    @contextmanager
    def reading(self, **inputs: DataFrame) -> Iterator[Warehouse]:
        """Attach inputs for the duration of the ``with`` block."""
        previous_inputs = dict(self._attached)
        try:
            yield self.attach(**inputs)
        finally:
            self._attached = previous_inputs

    def declare(self, **schemas: str) -> None:
        """Register schemas so that tables not yet written can be read as empty."""
        for table, schema in schemas.items():
            self._tables.setdefault(table, _empty_table_metadata(schema))

    def new_folder(self, name: str) -> str:
        """Return a unique, unused path in the warehouse."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def unused_folders(self) -> list[str]:
        """List folders of replaced tables and aborted steps; safe to delete while no job runs."""
        current = (folder for table in self._tables for folder in self.folders(table))
        referenced = {folder.split(f"/{_DAY_COLUMN}=")[0] for folder in current}
        tables = (
            name
            for name in self.journal.children(self.root)
            if not name.startswith("_")
        )
        table_dirs = (f"{self.root}/{table}" for table in tables)
        existing = {
            f"{path}/{name}"
            for path in table_dirs
            for name in self.journal.children(path)
        }
        return sorted(
            folder
            for folder in existing - referenced
            if _MANAGED_FOLDER_PATTERN.search(folder)
        )

    def has_finished(self, step_name: str, sequence_no: int = 0) -> bool:
        """Return whether a step has committed. Recurring steps, like micro-batches, are numbered."""
        return self._entry["steps"].get(step_name, -1) >= sequence_no

    @contextmanager
    def step(self, name: str | None = None, sequence_no: int = 0) -> Iterator[Step]:
        """Open a step whose writes commit atomically when the block exits without an error."""
        tables = copy.deepcopy(self._tables)
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            step = Step(self, name, tables, pool)
            yield step
            step.wait()
        steps = self._entry["steps"] | ({name: sequence_no} if name else {})
        entry = dict(
            self._entry, number=self._entry["number"] + 1, tables=tables, steps=steps
        )
        self.journal.add(entry)
        self._entry, self._tables = entry, tables

    def run_once(self, name: str, func: Callable[..., None], *args) -> None:
        """Run ``func(step, *args)`` as one step, unless that step has already committed."""
        if not self.has_finished(name):
            with self.step(name) as step:
                func(step, *args)

    def publish(
        self, table: str, df: DataFrame, by_day: str | None = None
    ) -> DataFrame:
        """Replace one table in its own step and return the committed result."""
        with self.step() as step:
            step.replace(table, df, by_day)
        return self.read(table)


Location = str | Warehouse


class Step(TableReader):
    """A transaction whose writes run concurrently and are visible only to it until commit."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str | None,
        tables: dict,
        pool: ThreadPoolExecutor,
    ):
        super().__init__(warehouse.spark, tables, warehouse._attached)
        self.warehouse = warehouse
        self.name = name
        self._pool = pool
        self._writes: dict[str, list[Future]] = {}

    def append(
        self,
        table: str,
        df: DataFrame,
        by_day: str | None = None,
        days: Iterable[date] = (),
    ) -> None:
        """Append ``df``, conformed to the table's schema; a new table takes the schema of ``df``.

        To enable pruning by day on read, either pass the ``days`` that the rows cover, or pass a
        date or timestamp column as ``by_day`` to partition by day, which ``replace_days`` requires.
        That column does not have to be in the table's schema.
        """
        if self.warehouse.before_write:
            self.warehouse.before_write(self, table)
        input_schema = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
        metadata = self._tables.setdefault(table, _empty_table_metadata(input_schema))
        if by_day:
            df = df.withColumn(_DAY_COLUMN, day_of(by_day))
        if metadata["schema"] not in (input_schema, input_schema.replace("`", "")):
            schema = StructType.fromDDL(
                metadata["schema"] + (f", {_DAY_COLUMN} date" if by_day else "")
            )
            df = df.select(schema.names).to(schema)
        write = inheritable_thread_target(self.spark)(self._write)
        future = self._pool.submit(write, table, df, by_day, sorted(map(str, days)))
        self._writes.setdefault(table, []).append(future)

    def replace(
        self,
        table: str,
        df: DataFrame,
        by_day: str | None = None,
        days: Iterable[date] = (),
    ) -> None:
        """Replace the table's data and schema with those of ``df``."""
        self.wait(table)
        self._tables.pop(table, None)
        self._writes.pop(table, None)
        self.append(table, df, by_day, days)

    def replace_days(
        self, table: str, df: DataFrame, by_day: str, days: Iterable[date]
    ) -> None:
        """Replace the partitions for ``days`` with ``df``, leaving other partitions untouched."""
        self.wait(table)
        folders = self._tables[table]["folders"]
        for stale_folder in _get_folders_for_days(folders, days):
            del folders[stale_folder]
        self.append(table, df, by_day)

    def keep(self, name: str, folder: str) -> None:
        """Register a non-table artifact, like a saved model, as the current version of ``name``."""
        self._tables[name] = {"schema": None, "folders": {folder: []}}

    def read(self, table: str, days: Iterable[date] | None = None) -> DataFrame:
        """Read a table, including this step's uncommitted writes."""
        self.wait(table)
        return super().read(table, days)

    def written(self, table: str) -> DataFrame:
        """Read only the rows that this step has written to a table."""
        return self.read_folders(table, self.wait(table))

    def wait(self, table: str | None = None) -> list[str]:
        """Wait for the writes to one table, or to all tables, and return their output folders."""
        tables = [table] if table else list(self._writes)
        futures = [future for name in tables for future in self._writes.get(name, [])]
        return [folder for future in futures for folder in future.result()]

    def _write(
        self, table: str, df: DataFrame, by_day: str | None, days: list[str]
    ) -> Folders:
        folder = self.warehouse.new_folder(table)
        options = _WRITE_OPTIONS.get(table, {})
        if by_day:
            # Rebalancing avoids small files per day and splits any day too large for one task.
            df.hint("rebalance", _DAY_COLUMN).write.options(**options).partitionBy(
                _DAY_COLUMN
            ).parquet(folder)
            partitions = [
                name for name in self.warehouse.journal.children(folder) if "=" in name
            ]
            folders = {
                f"{folder}/{name}": [name.removeprefix(f"{_DAY_COLUMN}=")]
                for name in partitions
            }
        else:
            df.write.options(**options).parquet(folder)
            folders = {folder: days}
        self._tables[table]["folders"].update(folders)
        return folders


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _empty_table_metadata(schema: str) -> dict:
    return {"schema": schema, "folders": {}}


def _initial_journal_entry(data_dir: str, adopt: bool) -> dict:
    tables = {table: _empty_table_metadata(schema) for table, schema in SCHEMAS.items()}
    for table in INPUT_TABLES | STORED_TABLES if adopt else INPUT_TABLES:
        tables[table]["folders"][table_path(data_dir, table)] = []
    return {"number": 0, "data_dir": data_dir, "tables": tables, "steps": {}}


def _get_folders_for_days(folders: Folders, days: Iterable[date]) -> list[str]:
    requested = set(map(str, days))
    return [
        folder
        for folder, folder_days in folders.items()
        if requested.intersection(folder_days)
    ]
