"""Create a warehouse, list the jobs or run one of them."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from nightledger import plans, streaming
from nightledger.model import BANK_DIMENSIONS
from nightledger.session import build_session
from nightledger.sources.database import read_source_table
from nightledger.sources.files import attach_inbox
from nightledger.sources.journal import ConcurrentRunError
from nightledger.sources.warehouse import Warehouse

# These jobs also read files already consumed by a load, so they use a separate ledger table to
# decide which files to skip.
_JOB_LEDGER_TABLES = {
    "upsert_transaction_corrections": "corrected_files",
    "back_out_transaction_file": "withdrawn_files",
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``plans`` and ``streaming`` functions that take ``(spark, location)``, by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "location"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (OSError, ConcurrentRunError, argparse.ArgumentError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("nightledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    create_parser = subparsers.add_parser("create", help="start a warehouse")
    create_parser.add_argument("root", help="where the warehouse keeps what it writes")
    create_parser.add_argument(
        "data_dir", help="the folder of <table>.parquet that it reads"
    )
    create_parser.add_argument(
        "--empty", action="store_true", help="adopt no facts, histories or marks"
    )
    create_parser.set_defaults(command=_create)

    unused_parser = subparsers.add_parser(
        "unused", help="list the folders that no table needs any more"
    )
    unused_parser.add_argument("root", help="the warehouse")
    unused_parser.set_defaults(command=_list_unused)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument(
        "location", help="a warehouse, or a folder of tables for a trial run"
    )
    run_parser.add_argument(
        "--file-date", type=date.fromisoformat, help="the night, as YYYY-MM-DD"
    )
    run_parser.add_argument(
        "--inbox", help="read the delivered .txt and .xlsx files from this folder"
    )
    run_parser.add_argument(
        "--jdbc-url", help="read accounts, cards and clients from this database"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another parameter of the job; separate the parts of a list by commas",
    )
    run_parser.add_argument(
        "--output", help="write the result here as Parquet instead of showing its top"
    )
    run_parser.set_defaults(command=_run)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(jobs().items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _create(options: argparse.Namespace) -> None:
    Warehouse.create(
        build_session(), options.root, options.data_dir, adopt=not options.empty
    )


def _list_unused(options: argparse.Namespace) -> None:
    for folder in Warehouse.open(build_session(), options.root).unused_folders():
        print(folder)


def _run(options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    parameters = inspect.signature(job).parameters
    if ("file_date" in parameters) != bool(options.file_date):
        verb = "takes no" if options.file_date else "needs"
        raise argparse.ArgumentError(None, f"{options.job} {verb} --file-date")
    job_kwargs = {
        name: vars(options)[name]
        for name in ("file_date", "inbox")
        if name in parameters
    }
    job_kwargs |= dict(_parse_parameter(job, assignment) for assignment in options.set)

    spark = build_session()
    warehouse = Warehouse.open(spark, options.location)
    if options.inbox and "inbox" not in job_kwargs:
        attach_inbox(
            warehouse,
            options.inbox,
            _JOB_LEDGER_TABLES.get(options.job, "consumed_files"),
        )
    if options.jdbc_url:
        for dimension in BANK_DIMENSIONS:
            source = read_source_table(spark, options.jdbc_url, dimension)
            warehouse.attach(**{dimension.source: source})
    result = job(spark, warehouse, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _parse_parameter(job: Callable, assignment: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, converting the value to the type of that parameter's default."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default not in (parameter.empty, None)
    }
    name, _, text = assignment.partition("=")
    if name not in defaults:
        valid_names = ", ".join(defaults) or "none"
        raise argparse.ArgumentError(
            None, f"no parameter {name}; {job.__name__} has {valid_names}"
        )
    try:
        return name, _parse_as_type_of(defaults[name], text)
    except ValueError as error:
        raise argparse.ArgumentError(None, f"{name}: {error}") from error


def _parse_as_type_of(default: Any, text: str) -> Any:
    if isinstance(default, tuple):
        return tuple(_parse_as_type_of(default[0], part) for part in text.split(","))
    return (
        default.fromisoformat(text)
        if isinstance(default, date)
        else type(default)(text)
    )
