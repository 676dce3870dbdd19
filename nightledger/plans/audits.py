"""Read-only source reconciliation and data quality audits for the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from nightledger.functions.text import bare_card
from nightledger.functions.times import day_of, seconds_interval
from nightledger.functions.versions import is_change_detected, is_open, is_version
from nightledger.model import BANK_DIMENSIONS, DIMENSIONS, Dimension
from nightledger.operators.joins import lookup_join, union_all
from nightledger.operators.marks import changed_since, read_watermarks
from nightledger.operators.sequences import with_earlier_max
from nightledger.operators.slices import HOT_VERSIONS_THRESHOLD, TimeSlices
from nightledger.operators.sync import get_current_versions
from nightledger.rules.documents import with_terminal_row_count
from nightledger.rules.holders import with_blacklist_flag
from nightledger.rules.operations import OPERATION_TYPES, rejected, is_successful
from nightledger.session import materialize
from nightledger.sources.warehouse import Location, Warehouse


def source_change_audit(spark: SparkSession, location: Location) -> DataFrame:
    """List each attribute in which a source row differs from its key's open version.

    ``detected`` is false for the changes to or from null that nightly change detection misses.
    """
    warehouse = Warehouse.open(spark, location)

    def compare_attribute(dimension: Dimension, name: str) -> Column:
        old, new = col("values")[name], col(name)
        transition = (
            when(old.eqNullSafe(new), None)
            .when(new.isNull(), "to_null")
            .when(old.isNull(), "from_null")
            .otherwise("changed")
        )
        return struct(
            lit(name).alias("column_name"),
            transition.alias("transition"),
            is_change_detected(dimension, name, f"values.{name}", name).alias(
                "detected"
            ),
        )

    def diff_dimension(dimension: Dimension) -> DataFrame:
        active_versions = get_current_versions(
            warehouse.read(dimension.history).filter(is_version()), dimension
        )
        comparisons = array(
            *(compare_attribute(dimension, name) for name in dimension.attributes)
        )
        return (
            warehouse.read(dimension.source)
            .join(active_versions, dimension.key)
            .select(*_source_columns(dimension), inline(comparisons))
            .filter(col("transition").isNotNull())
        )

    return union_all(map(diff_dimension, BANK_DIMENSIONS))


def source_key_reconciliation(spark: SparkSession, location: Location) -> DataFrame:
    """Classify keys that differ between source and history, or will after the next nightly refresh.

    A key is ``never_loaded``, ``not_reopened`` after reappearing in the source, actually
    ``deleted``, or a ``false_delete``: an unchanged key that the nightly refresh treats as deleted.
    """
    warehouse = Warehouse.open(spark, location)
    key_dfs = []
    for dimension, watermark in read_watermarks(warehouse.read("load_marks")).items():
        is_staged = coalesce(changed_since(watermark), lit(False)).alias("staged")
        is_active = (is_version() & is_open()).alias("live")
        key_dfs += [
            warehouse.read(dimension.source).select(
                *_source_columns(dimension), is_staged
            ),
            warehouse.read(dimension.history).select(
                *_source_columns(dimension), is_active
            ),
        ]
    # Each flag is null when the key is missing from the corresponding table.
    is_staged = bool_or("staged")
    is_active = bool_or("live")
    status = (
        when(is_staged.isNull(), when(is_active, "deleted"))
        .when(is_active.isNull(), "never_loaded")
        .when(~is_active, "not_reopened")
        .when(~is_staged, "false_delete")
    )
    return (
        union_all(key_dfs)
        .groupBy("source_table", "source_key")
        .agg(status.alias("verdict"))
        .filter(col("verdict").isNotNull())
    )


def history_integrity_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Find keys in all four histories that lack a contiguous timeline with exactly one open row.

    Counts open, duplicate and invalid rows, rows that overlap earlier ones, and gaps.
    """
    warehouse = Warehouse.open(spark, location)
    keys = ["entity_key", "history"]
    period_cols = ["effective_from", "effective_to"]

    def select_audit_columns(
        df: DataFrame, dimension: Dimension, *extra_cols: str
    ) -> DataFrame:
        return df.filter(col(dimension.key).isNotNull()).select(
            lit(dimension.history).alias("history"),
            col(dimension.key).cast("string").alias("entity_key"),
            *period_cols,
            *extra_cols,
        )

    histories = {
        dimension: warehouse.read(dimension.history) for dimension in DIMENSIONS
    }
    all_rows = union_all(
        select_audit_columns(df, dimension) for dimension, df in histories.items()
    )
    slices = TimeSlices.measure(
        all_rows, "entity_key", "effective_from", HOT_VERSIONS_THRESHOLD
    )
    distinct_rows = union_all(
        select_audit_columns(
            df.groupBy(df.columns).agg(F.count("*").alias("copies")),
            dimension,
            "copies",
        )
        for dimension, df in histories.items()
    )

    start = col("effective_from")
    row_count = col("copies")
    prev_max_end = col("reach")
    is_valid = coalesce(start <= col("effective_to"), lit(False))
    valid_end = when(is_valid, col("effective_to"))
    # Duplicates of a valid row overlap it even if the row itself overlaps nothing.
    overlap_count = when(start <= prev_max_end, row_count).otherwise(row_count - 1)
    counts = {
        "open_rows": when(is_open(), row_count),
        "repeated_rows": row_count - 1,
        "invalid_rows": when(~is_valid, row_count),
        "overlapping_rows": when(is_valid, overlap_count),
        "gaps": when(is_valid & (start > prev_max_end + seconds_interval(1)), 1),
    }
    return (
        with_earlier_max(distinct_rows, slices, keys, period_cols, valid_end, "reach")
        .groupBy("history", "entity_key")
        .agg(
            *(
                coalesce(F.sum(count), lit(0)).alias(name)
                for name, count in counts.items()
            )
        )
        .filter(
            "open_rows <> 1 OR repeated_rows + invalid_rows + overlapping_rows + gaps > 0"
        )
    )


def orphan_references(spark: SparkSession, location: Location) -> DataFrame:
    """Find card, terminal, account and client foreign keys missing from their history tables."""
    warehouse = Warehouse.open(spark, location)
    # Each entry is (referencing table, foreign key, target table, target key).
    relationships = {
        "transaction_card": (
            "fact_transactions",
            "card_num",
            "cards_hist",
            "trim(card_num)",
        ),
        "transaction_terminal": (
            "fact_transactions",
            "terminal",
            "terminals_hist",
            "terminal_id",
        ),
        "card_account": ("cards_hist", "account", "accounts_hist", "account"),
        "account_client": ("accounts_hist", "client", "clients_hist", "client_id"),
    }

    def read_keys(
        relationship: str, table: str, key_expr: str, is_target: bool
    ) -> DataFrame:
        return warehouse.read(table).select(
            lit(relationship).alias("link"),
            expr(key_expr).cast("string").alias("missing_key"),
            lit(is_target).alias("is_target"),
        )

    key_dfs = [
        read_keys(name, *spec[:2], is_target=False)
        for name, spec in relationships.items()
    ]
    key_dfs += [
        read_keys(name, *spec[2:], is_target=True)
        for name, spec in relationships.items()
    ]
    return (
        union_all(key_dfs)
        .filter(col("missing_key").isNotNull())
        .groupBy("link", "missing_key")
        .agg(F.count("*").alias("referring_rows"), bool_or("is_target").alias("exists"))
        .filter(~col("exists"))
        .drop("exists")
    )


def join_fanout_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the per-transaction fan-out of the nightly report's joins without running them.

    Row counts are multiplied along the join chain from clients to cards instead.
    """
    warehouse = Warehouse.open(spark, location)
    fanout = F.sum(coalesce("count", lit(1))).alias("count")
    clients = (
        warehouse.read("clients_hist").groupBy(col("client_id").alias("client")).count()
    )
    accounts = lookup_join(warehouse.read("accounts_hist"), clients, "client")
    accounts = accounts.groupBy("account").agg(fanout)
    cards = lookup_join(warehouse.read("cards_hist"), accounts, "account")
    cards = materialize(cards.groupBy(bare_card()).agg(fanout).filter("count > 1"))
    transactions = lookup_join(warehouse.read("fact_transactions"), cards, "card_num")
    return (
        with_terminal_row_count(transactions, warehouse.read("terminals_hist"))
        .groupBy(expr("coalesce(count, 1) * terminal_rows").alias("combinations"))
        .agg(F.count("*").alias("transactions"))
        .withColumn("joined_rows", col("combinations") * col("transactions"))
    )


def fact_quality_by_day(spark: SparkSession, location: Location) -> DataFrame:
    """Count stored transactions per day with data quality issues that hide them from a fraud rule.

    The rules use exact matches and skip nulls, so a degraded feed silently yields fewer findings.
    """
    quality_checks = {
        "without_id": col("transaction_id").isNull(),
        "without_card": coalesce(trim("card_num"), lit("")) == "",
        "padded_card": col("card_num") != trim("card_num"),
        "without_terminal": col("terminal").isNull(),
        "without_amount": col("amount").isNull(),
        "unusual_type": ~col("oper_type").isin(*OPERATION_TYPES).eqNullSafe(True),
        "unusual_result": ~(is_successful() | rejected()).eqNullSafe(True),
    }
    return (
        Warehouse.open(spark, location)
        .read("fact_transactions")
        .groupBy(day_of("transaction_date").alias("txn_day"))
        .agg(
            F.count("*").alias("transactions"),
            *(
                count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
    )


def blacklist_near_misses(spark: SparkSession, location: Location) -> DataFrame:
    """Find clients whose passport matches the blacklist except for whitespace, punctuation or case."""
    warehouse = Warehouse.open(spark, location)
    blacklist = warehouse.read("fact_blacklist")
    normalized_passport = upper(regexp_replace("passport_num", r"[^\p{L}\p{N}]", ""))
    normalized_blacklist = blacklist.groupBy(normalized_passport.alias("essence")).agg(
        F.min("passport_num").alias("listed_as"), F.min("entry_dt").alias("listed_on")
    )
    unmatched_clients = with_blacklist_flag(
        warehouse.read("bank_clients"), blacklist
    ).filter("NOT listed")
    candidates = unmatched_clients.withColumn("essence", normalized_passport).filter(
        "essence <> ''"
    )
    return lookup_join(candidates, normalized_blacklist, "essence", "inner").select(
        "client_id", "passport_num", "listed_as", "listed_on"
    )


def _source_columns(dimension: Dimension) -> list[Column]:
    return [
        lit(dimension.source_table).alias("source_table"),
        col(dimension.key).cast("string").alias("source_key"),
    ]
