"""Event type 3: a card is used in a different city within a day.

The nightly variant compares the city with the previous operation but the time with the next one,
over all combinations of history rows. The point-in-time variant compares both with the previous
operation and uses the terminal's city as of the transaction time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from nightledger.functions.text import bare_card, full_name
from nightledger.functions.times import DAY, seconds_interval, seconds_between
from nightledger.functions.versions import is_open
from nightledger.model import TERMINALS
from nightledger.operators.joins import lookup_join
from nightledger.operators.sequences import match_neighbours
from nightledger.operators.slices import TimeSlices
from nightledger.operators.timeline import Timeline
from nightledger.rules.operations import PAYMENT, filter_card_operations, card_slices
from nightledger.session import run_concurrently
from nightledger.sources.warehouse import TableReader

CITY_HOP = "3"


def build_city_timeline(tables: TableReader) -> Timeline:
    return Timeline.of(tables.read("terminals_hist"), TERMINALS, city="terminal_city")


def with_city(tables: TableReader, transactions: DataFrame) -> DataFrame:
    """Add the terminal's ``city`` as of each transaction's time, or null if unknown."""
    return build_city_timeline(tables).join(
        transactions, "terminal", "transaction_date"
    )


def detect_city_hops(operations_with_city: DataFrame, slices: TimeSlices) -> DataFrame:
    """Return the point-in-time findings for card operations already enriched with ``city``."""
    order_cols = ["transaction_date", "transaction_id", "city", "oper_type", "amount"]
    # Duplicates are adjacent and share a city, so deduplicating loses no findings.
    operations = slices.fold_copies(
        operations_with_city.select("card_num", *order_cols)
    )
    event_time = col("transaction_date")
    hops = match_neighbours(
        operations,
        slices,
        "card_num",
        order_cols,
        {"previous_city": ("city", -1), "previous_at": ("transaction_date", -1)},
        _is_city_change() & (event_time < col("previous_at") + seconds_interval(DAY)),
    )
    return hops.select(
        "transaction_id",
        event_time.alias("event_dt"),
        "amount",
        "card_num",
        "city",
        "previous_city",
        seconds_between(col("previous_at"), event_time).alias("seconds_since"),
        lit(CITY_HOP).alias("event_type"),
    )


def as_of_findings(tables: TableReader, transactions: DataFrame) -> DataFrame:
    """Return one row per transaction flagged by the point-in-time rule."""
    operations = filter_card_operations(transactions)
    operations_with_city, slices = run_concurrently(
        tables.spark,
        partial(with_city, tables, operations),
        partial(card_slices, operations),
    )
    return detect_city_hops(operations_with_city, slices)


def nightly_findings(tables: TableReader, transactions: DataFrame) -> DataFrame:
    """Return the nightly findings without fanning out to all combinations of history rows.

    The combinations for one transaction and city sort next to each other. Only the first can
    differ in city from the previous row, and its next row is within a day if there is a second.
    So it is enough to know each card's first holder, and whether there are several.
    """
    operations = filter_card_operations(transactions)
    slices = card_slices(operations)
    terminal_cities = (
        tables.read("terminals_hist")
        .groupBy(
            col("terminal_id").alias("terminal"), col("terminal_city").alias("city")
        )
        .agg((count("*") > 1).alias("several_terminals"))
    )
    order_cols = ["transaction_date", "transaction_id", "city", "oper_type"]
    operations_with_city = lookup_join(operations, terminal_cities, "terminal").select(
        "card_num", *order_cols, "several_terminals"
    )
    city_changes = match_neighbours(
        slices.fold_copies(operations_with_city),
        slices,
        "card_num",
        order_cols,
        {"previous_city": ("city", -1), "next_at": ("transaction_date", 1)},
        _is_city_change(),
    )
    has_next_within_day = (
        (col("next_at") < col("transaction_date") + seconds_interval(DAY))
        | col("several_terminals")
        | (col("copies") > 1)
    )
    city_changes = city_changes.select(
        "card_num", "transaction_date", has_next_within_day.alias("followed")
    )
    is_city_hop = col("followed") | col("several_holders")
    return lookup_join(
        city_changes,
        _get_first_holder_per_card(tables),
        "card_num",
        "inner",
        is_city_hop,
    ).select(
        col("transaction_date").alias("event_dt"),
        "holder.passport",
        "holder.fio",
        "holder.phone",
        lit(CITY_HOP).alias("event_type"),
    )


def _is_city_change() -> Column:
    """Check for a change of city, excluding payments because they can be made remotely."""
    return (col("city") != col("previous_city")) & (col("oper_type") != PAYMENT)


def _get_first_holder_per_card(tables: TableReader) -> DataFrame:
    """Return the first open client row for each card number as stored, sorting nulls last."""
    holder = struct(
        col("passport_num").isNull().alias("no_passport"),
        col("passport_num").alias("passport"),
        full_name().alias("fio"),
        col("phone").isNull().alias("no_phone"),
        "phone",
    )
    clients = (
        tables.read("clients_hist")
        .filter(is_open())
        .groupBy(col("client_id").alias("client"))
        .agg(F.min(holder).alias("holder"), count("*").alias("rows"))
    )
    holder_aggs = (F.min("holder").alias("holder"), F.sum("rows").alias("rows"))
    accounts = lookup_join(tables.read("accounts_hist"), clients, "client", "inner")
    accounts = accounts.groupBy("account").agg(*holder_aggs)
    cards = lookup_join(tables.read("cards_hist"), accounts, "account", "inner")
    cards = cards.groupBy("card_num").agg(*holder_aggs)
    return cards.select(
        bare_card(), "holder", (col("rows") > 1).alias("several_holders")
    )
