"""Streaming fraud alerts on transactions and blacklist sheets, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from nightledger.functions.amounts import total
from nightledger.functions.text import bare_card, get_cell
from nightledger.model import SCHEMAS
from nightledger.operators.joins import lookup_join, union_all
from nightledger.rules.city_hops import build_city_timeline, detect_city_hops
from nightledger.rules.documents import nightly_event_type
from nightledger.rules.holders import (
    materialize_client_cards,
    cards_with_accounts,
    with_blacklist_flag,
)
from nightledger.rules.operations import filter_card_operations, card_slices
from nightledger.session import materialize
from nightledger.sources.inbox import BLACKLIST_FILES, with_file_date
from nightledger.sources.warehouse import Location, Step, Warehouse
from nightledger.streaming.feeds import Feed, sheet_feed
from nightledger.streaming.runner import (
    is_on_days,
    run_transaction_stream,
    read_batch_state,
    save_batch_state,
    run_stream,
    shift_days,
)

_ALERT_SCHEMA = "transaction_id string, event_dt timestamp_ntz, card_num string"


def stream_document_alerts(
    spark: SparkSession, location: Location, feed: Feed | None = None
) -> DataFrame:
    """Generate type 1 and 2 alerts using the current cards, accounts, clients and blacklist.

    ``feed`` is the transaction stream. Returns all alerts generated so far.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.declare(
        document_alerts=f"{_ALERT_SCHEMA}, passport string, phone string, event_type string"
    )
    clients = with_blacklist_flag(
        warehouse.read("bank_clients"), warehouse.read("fact_blacklist")
    )
    cardholders = materialize(
        lookup_join(cards_with_accounts(warehouse), clients, "client_id").select(
            bare_card(),
            "valid_to",
            "passport_num",
            "passport_valid_to",
            "phone",
            "listed",
        )
    )

    def append_alerts(step: Step, batch_df: DataFrame) -> None:
        event_type = nightly_event_type(col("transaction_date"))
        alerts = lookup_join(
            batch_df, cardholders, "card_num", "inner", event_type.isNotNull()
        ).select(
            "transaction_id",
            col("transaction_date").alias("event_dt"),
            "card_num",
            col("passport_num").alias("passport"),
            "phone",
            event_type.alias("event_type"),
        )
        step.append("document_alerts", alerts)

    run_transaction_stream(warehouse, "document_alerts", feed, append_alerts)
    return warehouse.read("document_alerts")


def stream_city_hop(
    spark: SparkSession, location: Location, feed: Feed | None = None
) -> DataFrame:
    """Maintain point-in-time type 3 alerts, retracting those invalidated by late-arriving rows.

    A new row can only affect alerts on its own day and the next, and recomputing those needs only
    a one-day lookback. ``feed`` is the transaction stream. Returns the active alerts.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.declare(
        city_hop_operations=SCHEMAS["fact_transactions"],
        city_hop_alerts=f"{_ALERT_SCHEMA}, city string, previous_city string",
    )
    city_timeline = build_city_timeline(warehouse)

    def recompute_alerts(step: Step, batch_df: DataFrame) -> None:
        new_operations, batch_days = save_batch_state(
            step, "city_hop_operations", filter_card_operations(batch_df)
        )
        affected_cards = new_operations.select("card_num").distinct()
        affected_days = shift_days(batch_days, 0, 1)
        context_days = shift_days(batch_days, -1, 0, 1)
        prior_operations = read_batch_state(
            warehouse, "city_hop_operations", context_days
        )
        operations = lookup_join(
            prior_operations, affected_cards, "card_num", "left_semi"
        ).unionByName(new_operations)
        operations_with_city = city_timeline.join(
            operations, "terminal", "transaction_date"
        )
        existing_alerts = step.read("city_hop_alerts", affected_days)
        alerts = (
            detect_city_hops(
                operations_with_city,
                card_slices(prior_operations.unionByName(new_operations)),
            )
            .filter(is_on_days("event_dt", affected_days))
            .select(existing_alerts.columns)
            .unionByName(
                lookup_join(existing_alerts, affected_cards, "card_num", "left_anti")
            )
        )
        step.replace_days("city_hop_alerts", alerts, "event_dt", affected_days)

    run_transaction_stream(warehouse, "city_hop", feed, recompute_alerts)
    return warehouse.read("city_hop_alerts")


def stream_blacklist_rescreen(
    spark: SparkSession, location: Location, inbox: str | None = None
) -> DataFrame:
    """Aggregate all card transactions for each client whose passport is newly blacklisted.

    The fact table is scanned once per client; a repeated blacklist entry can only make
    ``first_file_date`` earlier. Streams workbooks from the ``inbox`` directory if given, otherwise
    from the ``inbox_sheets`` table.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.declare(
        newly_listed_clients="client_id bigint, passport_num string, first_file_date date, "
        "transactions bigint, amount decimal(28,2), last_used timestamp_ntz"
    )
    clients = with_blacklist_flag(
        warehouse.read("bank_clients"), warehouse.read("fact_blacklist")
    )
    non_blacklisted_clients = clients.filter(~col("listed")).select(
        "client_id", "passport_num"
    )

    def rescreen_clients(step: Step, batch_df: DataFrame) -> None:
        passports = (
            with_file_date(batch_df, BLACKLIST_FILES)
            .filter(col("row_no") > 1)
            .groupBy(get_cell("cells", 1).alias("passport_num"))
            .agg(F.min("file_date").alias("first_file_date"))
        )
        matched_clients = materialize(
            lookup_join(non_blacklisted_clients, passports, "passport_num", "inner")
        )
        screened_clients = step.read("newly_listed_clients")
        new_client_ids = matched_clients.join(
            screened_clients, "client_id", "left_anti"
        ).select("client_id")
        cards = materialize_client_cards(step, new_client_ids)
        transactions = lookup_join(
            step.read("fact_transactions"), cards, "card_num", "inner"
        ).selectExpr(
            "client_id", "1 AS transactions", "amount", "transaction_date AS last_used"
        )
        merged = (
            union_all([screened_clients, matched_clients, transactions])
            .groupBy("client_id")
            .agg(
                F.max("passport_num").alias("passport_num"),
                F.min("first_file_date").alias("first_file_date"),
                coalesce(F.sum("transactions"), lit(0)).alias("transactions"),
                total().alias("amount"),
                F.max("last_used").alias("last_used"),
            )
        )
        step.replace("newly_listed_clients", merged)

    feed = sheet_feed(warehouse, BLACKLIST_FILES, inbox)
    run_stream(warehouse, "blacklist_rescreen", feed, rescreen_clients)
    return warehouse.read("newly_listed_clients")
