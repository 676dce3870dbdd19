"""Point-in-time views of cards, cardholders and turnover, built from the history tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    get,
    greatest,
    grouping_id,
    lag,
    least,
    row_number,
    trunc,
    when,
)

from nightledger.functions.amounts import total
from nightledger.functions.text import bare_card
from nightledger.functions.times import day_of
from nightledger.functions.versions import is_version
from nightledger.model import ACCOUNTS, CARDS, CLIENTS, TERMINALS, TRANSACTION_COLUMNS
from nightledger.operators.joins import lookup_join
from nightledger.operators.sequences import merge_overlapping_periods
from nightledger.operators.slices import HOT_VERSIONS_THRESHOLD, TimeSlices
from nightledger.operators.timeline import Timeline, get_versions_as_of
from nightledger.rules.city_hops import with_city
from nightledger.rules.documents import build_holder_timeline
from nightledger.rules.operations import is_successful
from nightledger.sources.warehouse import Location, Warehouse

DEFAULT_PORTFOLIO_TIME = datetime(2024, 2, 1)


def card_portfolio_as_of(
    spark: SparkSession, location: Location, time: datetime = DEFAULT_PORTFOLIO_TIME
) -> DataFrame:
    """Return every card in effect at ``time``, with its account and holder as of that time."""
    warehouse = Warehouse.open(spark, location)
    cards, accounts, clients = (
        get_versions_as_of(warehouse.read(dimension.history), dimension, time)
        for dimension in (CARDS, ACCOUNTS, CLIENTS)
    )
    card_accounts = lookup_join(
        cards, accounts.withColumnRenamed("client", "client_id"), "account"
    )
    holders = clients.select("client_id", "passport_num", "passport_valid_to", "phone")
    return lookup_join(card_accounts, holders, "client_id")


def card_ownership_timeline(spark: SparkSession, location: Location) -> DataFrame:
    """Return the contiguous ownership periods for each card and client, across accounts."""
    warehouse = Warehouse.open(spark, location)
    is_valid_version = is_version() & (col("effective_from") <= col("effective_to"))
    cards = (
        warehouse.read("cards_hist")
        .filter(is_valid_version)
        .groupBy(bare_card(), "account", col("effective_from").alias("card_from"))
        .agg(F.max("effective_to").alias("card_to"))
    )
    account_periods = (
        warehouse.read("accounts_hist")
        .filter(is_valid_version & col("client").isNotNull())
        .select("account", "client", "effective_from", "effective_to")
        .toDF("account", "client_id", "start", "end")
    )
    # Merge account versions first so each card joins to ownership periods, not to every version.
    account_slices = TimeSlices.measure(
        account_periods, "account", "start", HOT_VERSIONS_THRESHOLD
    )
    account_periods = merge_overlapping_periods(
        account_periods, account_slices, ["account", "client_id"]
    )
    overlap = {"start": greatest("start", "card_from"), "end": least("end", "card_to")}
    periods = lookup_join(
        cards, account_periods, "account", "inner", overlap["start"] <= overlap["end"]
    )

    card_starts = warehouse.read("cards_hist").select(bare_card(), "effective_from")
    card_slices = TimeSlices.measure(
        card_starts, "card_num", "effective_from", HOT_VERSIONS_THRESHOLD
    )
    ownership = merge_overlapping_periods(
        periods.withColumns(overlap), card_slices, ["card_num", "client_id"]
    )
    return ownership.selectExpr(
        "card_num",
        "client_id",
        "start AS owned_from",
        "CAST(end AS STRING) AS owned_to",
    )


def enrich_transactions_as_of(spark: SparkSession, location: Location) -> DataFrame:
    """Write each transaction with its account, client and terminal as of the transaction time."""
    warehouse = Warehouse.open(spark, location)
    terminals = Timeline.of(
        warehouse.read("terminals_hist"),
        TERMINALS,
        terminal_type="terminal_type",
        terminal_city="terminal_city",
    )
    holders = build_holder_timeline(warehouse).materialized()
    txns_with_holder = holders.join(
        warehouse.read("fact_transactions"), "transaction_date"
    )
    enriched = terminals.join(txns_with_holder, "terminal", "transaction_date").select(
        *TRANSACTION_COLUMNS,
        "account",
        "client_id",
        "passport_num",
        "terminal_type",
        "terminal_city",
    )
    return warehouse.publish("enriched_transactions", enriched)


def turnover_rollup(spark: SparkSession, location: Location) -> DataFrame:
    """Roll up successful turnover by month, point-in-time city and operation type.

    ``group_level`` is the number of grouping columns, from 3 down to 0 for the grand total.
    """
    warehouse = Warehouse.open(spark, location)
    group_cols = ["month_start", "city", "oper_type"]
    successful = warehouse.read("fact_transactions").filter(
        is_successful() & col("transaction_date").isNotNull()
    )
    per_card = (
        with_city(warehouse, successful)
        .withColumn("month_start", trunc(day_of("transaction_date"), "month"))
        .groupBy(*group_cols, "card_num")
        .agg(count("*").alias("transactions"), F.sum("amount").alias("amount"))
    )
    # Count only each card's first row in a group, so distinct counts become plain sums.
    new_card_counts = [
        count_if(col("new_from_level") <= level) for level in range(len(group_cols) + 1)
    ]
    groups = (
        per_card.withColumn("new_from_level", _coarsest_first_seen_level(group_cols))
        .groupBy(group_cols)
        .agg(
            F.sum("transactions").alias("transactions"),
            array(*new_card_counts).alias("new_cards"),
            F.sum("amount").alias("amount"),
        )
    )
    group_level = len(group_cols) - bit_count(grouping_id())
    card_counts = array(
        *(F.sum(col("new_cards")[level]) for level in range(len(group_cols) + 1))
    )
    return (
        groups.rollup(*group_cols)
        .agg(
            group_level.alias("group_level"),
            F.sum("transactions").alias("transactions"),
            get(card_counts, group_level).alias("cards"),
            total().alias("amount"),
        )
        .select("group_level", *group_cols, "transactions", "cards", "amount")
    )


def _coarsest_first_seen_level(group_cols: list[str]) -> Column:
    """Return the coarsest rollup level at which a row is its card's first; null for a null card."""
    window = Window.partitionBy("card_num").orderBy(*group_cols)
    coarsest_level = when(col("card_num").isNull(), None).when(
        row_number().over(window) == 1, 0
    )
    for level, name in enumerate(group_cols, start=1):
        coarsest_level = coarsest_level.when(
            ~col(name).eqNullSafe(lag(name).over(window)), level
        )
    return coarsest_level
