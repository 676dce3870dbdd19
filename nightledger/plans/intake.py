"""Ingestion jobs that catalog, land, parse and validate inbox files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    lit,
    regexp_extract,
    struct,
    when,
)

from nightledger.functions.amounts import total
from nightledger.functions.times import day, day_of
from nightledger.model import TERMINALS, TRANSACTION_COLUMNS, TRANSACTION_VALUE_COLUMNS
from nightledger.operators.facts import (
    deduplicate_new_transactions,
    flag_new_transactions,
    split_possible_duplicates,
)
from nightledger.operators.joins import lookup_join, union_all
from nightledger.operators.sync import diff_snapshots
from nightledger.sources.inbox import (
    FILE_KINDS,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    parse_file_date,
    pending_dates,
    read_pending_rows,
    read_rows_for_dates,
)
from nightledger.sources.parsing import (
    parse_terminals,
    parse_transactions,
    stage_transactions,
)
from nightledger.sources.warehouse import Location, Warehouse


def inbox_file_catalog(spark: SparkSession, location: Location) -> DataFrame:
    """List every inbox file with its kind, its date and whether its nightly batch is complete.

    A file name is ``recognised`` regardless of extension, so files in the wrong format are visible.
    Other files get the status ``in_folder`` or ``unknown``.
    """
    warehouse = Warehouse.open(spark, location)
    lines = warehouse.read("inbox_lines").selectExpr("file_name", "line_no AS row_no")
    rows = lines.unionByName(
        warehouse.read("inbox_sheets").select("file_name", "row_no")
    )
    kind_pattern = "|".join(kind.name for kind in FILE_KINDS)
    is_recognised = col("file_date").isNotNull()
    files = (
        rows.groupBy("file_name")
        .agg(count_if(col("row_no") > 1).alias("data_rows"))
        .withColumn("file_date", parse_file_date(kind_pattern, "[A-Za-z0-9]+"))
        .withColumn(
            "kind", when(is_recognised, regexp_extract("file_name", kind_pattern, 0))
        )
    )
    batches = files.groupBy("file_date").agg(
        (count_distinct("kind") == len(FILE_KINDS)).alias("night_complete")
    )
    status = (
        when(is_recognised, "recognised")
        .when(col("file_name").contains("/"), "in_folder")
        .otherwise("unknown")
    )
    return lookup_join(files, batches, "file_date").select(
        "file_name",
        status.alias("status"),
        "kind",
        "file_date",
        "night_complete",
        "data_rows",
    )


def land_complete_nights(
    spark: SparkSession, location: Location, run_no: int = 1
) -> DataFrame:
    """Copy the raw rows of complete nightly batches to ``landing`` and return the ledger.

    Each file is landed exactly once. Its rows and ledger entry are committed atomically, so the job
    is safe to rerun or interrupt.
    """
    warehouse = Warehouse.open(spark, location)
    if dates := pending_dates(warehouse, *FILE_KINDS, ledger="landing_ledger"):
        rows = union_all(
            read_rows_for_dates(warehouse, kind, dates).withColumnRenamed(
                "line_no", "row_no"
            )
            for kind in FILE_KINDS
        )
        is_data = col("row_no") > 1
        ledger_entries = rows.groupBy("file_name", "file_date").agg(
            lit(run_no).alias("run_no"), count_if(is_data).alias("landed_rows")
        )
        with warehouse.step() as step:
            step.append("landing", rows.filter(is_data))
            step.append("landing_ledger", ledger_entries)
    return warehouse.read("landing_ledger")


def parse_transaction_files(spark: SparkSession, location: Location) -> DataFrame:
    """Parse all pending transaction files and write the valid rows, partitioned by file date."""
    warehouse = Warehouse.open(spark, location)
    parsed = parse_transactions(read_pending_rows(warehouse, TRANSACTION_FILES))
    return warehouse.publish("parsed_transactions", parsed.good, by_day="file_date")


def transaction_rejects(spark: SparkSession, location: Location) -> DataFrame:
    """Quarantine the invalid lines of pending transaction files with their rejection reasons."""
    warehouse = Warehouse.open(spark, location)
    rejected = parse_transactions(
        read_pending_rows(warehouse, TRANSACTION_FILES)
    ).rejected
    lines = rejected.withColumnsRenamed({"row_no": "line_no", "content": "line"})
    return warehouse.publish("transaction_rejects", lines)


def read_terminal_snapshots(spark: SparkSession, location: Location) -> DataFrame:
    """Write all pending terminal sheets as deduplicated snapshots, partitioned by file date.

    ``copies`` and ``conflicting`` flag duplicate ids within a sheet. Rows without an id and
    superseded duplicates are quarantined in ``terminal_rejects``.
    """
    warehouse = Warehouse.open(spark, location)
    snapshots = parse_terminals(read_pending_rows(warehouse, TERMINAL_FILES))
    with warehouse.step() as step:
        step.replace("terminal_snapshots", snapshots.good, by_day="file_date")
        step.replace("terminal_rejects", snapshots.rejected)
    return warehouse.read("terminal_snapshots")


def terminal_snapshot_diff(spark: SparkSession, location: Location) -> DataFrame:
    """List the terminals added, removed or changed between consecutive pending snapshots."""
    warehouse = Warehouse.open(spark, location)
    dates = pending_dates(warehouse, TERMINAL_FILES)
    date_array = array(*map(day, dates)).cast("array<date>")
    snapshots = parse_terminals(
        read_pending_rows(warehouse, TERMINAL_FILES)
    ).good.select(
        "terminal_id",
        struct(*TERMINALS.attributes).alias("values"),
        (array_position(date_array, col("file_date")) - 1).cast("int").alias("place"),
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return diff_snapshots(snapshots, "terminal_id", len(dates) - 1).select(
        get(date_array, col("place")).alias("file_date"),
        "terminal_id",
        change_type.alias("change_type"),
        *(
            col(side)[f"terminal_{attribute}"].alias(f"{side}_{attribute}")
            for attribute in ("type", "city", "address")
            for side in ("old", "new")
        ),
    )


def load_control_totals(spark: SparkSession, location: Location) -> DataFrame:
    """Reconcile each pending transaction file by counting rejected, known and inserted lines."""
    warehouse = Warehouse.open(spark, location)
    lines = read_pending_rows(warehouse, TRANSACTION_FILES)
    valid_lines = stage_transactions(lines).good
    flagged_lines = flag_new_transactions(
        valid_lines, warehouse.read("fact_transactions")
    )
    is_data = (col("line_no") > 1) & (col("line") != "")
    combined = union_all(
        [
            lines.select("file_date", is_data.alias("is_data")),
            flagged_lines.select("file_date", "is_new", "amount"),
        ]
    )
    return combined.groupBy("file_date").agg(
        count_if("is_data").alias("data_lines"),
        (count_if("is_data") - count("is_new")).alias("rejected"),
        count_if(~col("is_new")).alias("known"),
        count_if("is_new").alias("inserted"),
        total(when(col("is_new"), col("amount"))).alias("inserted_amount"),
    )


def late_arrival_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Count new transactions by file date and lag in days, to size the report lookback window."""
    warehouse = Warehouse.open(spark, location)
    lines = stage_transactions(read_pending_rows(warehouse, TRANSACTION_FILES)).good
    lag_days = datediff("file_date", day_of("transaction_date"))
    return (
        deduplicate_new_transactions(lines, warehouse.read("fact_transactions"))
        .groupBy("file_date", lag_days.alias("lag_days"))
        .agg(count("*").alias("transactions"), total().alias("amount"))
    )


def resent_transaction_conflicts(spark: SparkSession, location: Location) -> DataFrame:
    """Find existing or incoming ids with conflicting values and list the columns that differ.

    The insert-only load drops such a row if its id already exists and inserts duplicates otherwise.
    """
    warehouse = Warehouse.open(spark, location)
    lines = stage_transactions(read_pending_rows(warehouse, TRANSACTION_FILES)).good
    combined = warehouse.read("fact_transactions").unionByName(
        lines.select(*TRANSACTION_COLUMNS)
    )
    _, candidates = split_possible_duplicates(
        combined.filter(col("transaction_id").isNotNull())
    )
    variants = candidates.groupBy(*TRANSACTION_COLUMNS).count()
    # Wrap each column in a struct so that min and max do not ignore nulls.
    differing_columns = [
        when(F.min(struct(name)) != F.max(struct(name)), name)
        for name in TRANSACTION_VALUE_COLUMNS
    ]
    return (
        variants.groupBy("transaction_id")
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
            concat_ws(",", *differing_columns).alias("differing"),
        )
        .filter("variants > 1")
    )
