"""Reports for fraud analysts: summaries, cases, rankings and early warnings."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    flatten,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    trim,
    when,
)

from nightledger.functions.amounts import total
from nightledger.functions.times import HOUR, day_of, moment
from nightledger.model import TRANSACTION_COLUMNS
from nightledger.operators.joins import lookup_join, union_all
from nightledger.operators.sequences import session_bucket, with_session_start
from nightledger.rules import city_hops, documents
from nightledger.rules.findings import all_findings
from nightledger.rules.holders import (
    materialize_client_cards,
    cards_with_accounts,
    listings,
)
from nightledger.rules.operations import is_successful
from nightledger.schedule import DEFAULT_FILE_DATE
from nightledger.session import run_concurrently, materialize
from nightledger.sources.warehouse import Location, Warehouse

CASE_GAP = 72 * HOUR


def fraud_daily_summary(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate point-in-time findings by day and type, counting the cards new to each type."""
    per_card = (
        _get_all_findings(Warehouse.open(spark, location))
        .groupBy(day_of("event_dt").alias("event_day"), "event_type", "card_num")
        .agg(count("*").alias("findings"), F.sum("amount").alias("amount"))
    )
    first_day = F.min("event_day").over(Window.partitionBy("event_type", "card_num"))
    return (
        per_card.withColumn("is_new", col("event_day") == first_day)
        .groupBy("event_day", "event_type")
        .agg(
            F.sum("findings").alias("findings"),
            count("*").alias("cards"),
            count_if("is_new").alias("new_cards"),
            total().alias("amount"),
        )
    )


def fraud_cases(spark: SparkSession, location: Location) -> DataFrame:
    """Sessionize each card's findings at gaps over 72 hours and publish one case per session."""
    warehouse = Warehouse.open(spark, location)
    buckets = (
        _get_all_findings(warehouse)
        .groupBy("card_num", session_bucket("event_dt", CASE_GAP))
        .agg(
            F.min("event_dt").alias("first_at"),
            F.max("event_dt").alias("last_at"),
            count("*").alias("findings"),
            collect_set("event_type").alias("types"),
            F.sum("amount").alias("amount"),
        )
    )
    event_types = sort_array(array_distinct(flatten(collect_set("types"))))
    cases = (
        with_session_start(buckets, "card_num", "first_at", "last_at", CASE_GAP)
        .groupBy("card_num", col("session_start").alias("opened_at"))
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("findings").alias("findings"),
            array_join(event_types, ",").alias("event_types"),
            total().alias("amount"),
        )
    )
    return warehouse.publish("fraud_cases", cases)


def fraud_rule_comparison(spark: SparkSession, location: Location) -> DataFrame:
    """Cross-tabulate the nightly and point-in-time rule results for event types 1 and 2.

    A transaction's nightly result is the most severe event type among its report rows.
    """
    warehouse = Warehouse.open(spark, location)
    holders = documents.build_holder_timeline_with_blacklist(warehouse)
    txn_time = col("transaction_date")
    # A null timestamp is treated as preceding every expiry, so only the blacklist can flag it.
    in_interval = (col("after").isNull() | (txn_time > col("after"))) & coalesce(
        txn_time <= col("until"), lit(True)
    )

    def evaluate_both_rules(transactions: DataFrame, max_time: Column) -> DataFrame:
        evaluated, intervals = run_concurrently(
            spark,
            lambda: documents.judge_until(holders, transactions, max_time),
            lambda: materialize(_build_report_intervals(warehouse, max_time)),
        )
        evaluated = evaluated.selectExpr(
            *TRANSACTION_COLUMNS, "event_type AS as_of_type"
        )
        return lookup_join(evaluated, intervals, "card_num", "left", in_interval)

    results = documents.evaluate_with_postdated_split(
        warehouse.read("fact_transactions"), evaluate_both_rules
    )
    return (
        documents.with_terminal_row_count(results, warehouse.read("terminals_hist"))
        .groupBy(
            coalesce(documents.nightly_event_type(txn_time), lit("none")).alias(
                "nightly_type"
            ),
            coalesce("as_of_type", lit("none")).alias("as_of_type"),
        )
        .agg(
            count("*").alias("transactions"),
            expr("coalesce(sum(copies * terminal_rows), 0)").alias("report_rows"),
        )
    )


def terminal_fraud_ranking(
    spark: SparkSession, location: Location, places: int = 10
) -> DataFrame:
    """Rank each city's terminals by their number of point-in-time findings of types 1 and 2."""
    warehouse = Warehouse.open(spark, location)
    evaluated = documents.evaluate_as_of(warehouse, warehouse.read("fact_transactions"))
    terminals = (
        city_hops.with_city(warehouse, evaluated)
        .filter(col("city").isNotNull())
        .groupBy("city", "terminal")
        .agg(count("*").alias("transactions"), count("event_type").alias("findings"))
        .filter("findings > 0")
    )
    # Spark keeps only each task's top N rows per city before it shuffles for this window.
    rank_window = Window.partitionBy("city").orderBy(desc("findings"), "terminal")
    return (
        terminals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("city", "place", "terminal", "transactions", "findings")
        .withColumn("finding_rate", col("findings") / col("transactions"))
    )


def city_hop_routes(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate city hops by route, with hop counts, distinct cards and durations.

    The exact median is computed from a histogram with at most one row per second of a day.
    """
    warehouse = Warehouse.open(spark, location)
    route_cols = ["previous_city", "city"]
    hops = city_hops.as_of_findings(warehouse, warehouse.read("fact_transactions"))
    # Aggregate by (route, duration) and by (route, card) in a single pass.
    grouping_sets = [[*route_cols, "seconds_since"], [*route_cols, "card_num"]]
    histogram = (
        hops.groupingSets(grouping_sets, *route_cols, "seconds_since", "card_num")
        .count()
        .groupBy(*route_cols, "seconds_since")
        .agg(
            F.sum(when(col("card_num").isNull(), col("count"))).alias("hops"),
            count("card_num").alias("cards"),
        )
    )
    route_window = Window.partitionBy(route_cols)
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("hops").over(route_window.orderBy("seconds_since")),
            "in_all": F.sum("hops").over(route_window),
        }
    )
    duration = col("seconds_since")
    lower_median = F.min(when(2 * col("so_far") >= col("in_all"), duration))
    upper_median = F.min(when(2 * col("so_far") > col("in_all"), duration))
    return cumulative_counts.groupBy(route_cols).agg(
        F.sum("hops").alias("hops"),
        F.sum("cards").alias("cards"),
        F.min(duration).alias("min_seconds"),
        ((lower_median + upper_median) / 2).alias("median_seconds"),
        F.sum(when(duration < HOUR, col("hops")).otherwise(0)).alias("within_hour"),
    )


def blacklist_exposure(spark: SparkSession, location: Location) -> DataFrame:
    """List current blacklisted clients with their card activity before and since blacklisting."""
    warehouse = Warehouse.open(spark, location)
    clients = warehouse.read("bank_clients").select("client_id", "passport_num")
    blacklisted = lookup_join(
        clients, listings(warehouse.read("fact_blacklist")), "passport_num", "inner"
    )
    cards = materialize_client_cards(warehouse, blacklisted)
    successful_txns = warehouse.read("fact_transactions").filter(
        is_successful() & col("transaction_date").isNotNull()
    )
    before_blacklisting = coalesce(
        day_of("transaction_date") < col("listed_on"), lit(False)
    )
    client_txns = lookup_join(successful_txns, cards, "card_num", "inner").select(
        *blacklisted.columns, before_blacklisting.alias("was_before"), "amount"
    )
    return (
        union_all([blacklisted, cards, client_txns])
        .groupBy(blacklisted.columns)
        .agg(
            count("card_num").alias("cards"),
            count_if("was_before").alias("before_listing"),
            count_if(~col("was_before")).alias("since_listing"),
            total(when(~col("was_before"), col("amount"))).alias("amount_since"),
        )
    )


def expiring_documents(
    spark: SparkSession,
    location: Location,
    file_date: date = DEFAULT_FILE_DATE,
    days: int = 30,
) -> DataFrame:
    """List cards whose account or holder's passport expires within ``days`` of the run.

    ``recent_transactions`` uses a lookback of the same length to show how many findings to expect.
    """
    warehouse = Warehouse.open(spark, location)
    run_date = file_date + timedelta(days=1)
    period = timedelta(days=days)
    passports = warehouse.read("bank_clients").select("client_id", "passport_valid_to")
    expires_at = col("expires_at")
    expiring = (
        lookup_join(cards_with_accounts(warehouse), passports, "client_id")
        .withColumnsRenamed({"valid_to": "account", "passport_valid_to": "passport"})
        .unpivot(
            ["card_num", "client_id"], ["account", "passport"], "document", "expires_at"
        )
        .filter(
            (expires_at >= moment(run_date)) & (expires_at < moment(run_date + period))
        )
    )
    txn_counts = (
        warehouse.read("fact_transactions")
        .filter(col("transaction_date") >= moment(run_date - period))
        .groupBy(col("card_num").alias("bare_card"))
        .count()
    )
    return lookup_join(
        expiring.withColumn("bare_card", trim("card_num")), txn_counts, "bare_card"
    ).select(
        "card_num",
        "document",
        "client_id",
        "expires_at",
        coalesce("count", lit(0)).alias("recent_transactions"),
    )


def _get_all_findings(warehouse: Warehouse) -> DataFrame:
    return all_findings(warehouse, warehouse.read("fact_transactions"))


def _build_report_intervals(warehouse: Warehouse, max_time: Column) -> DataFrame:
    """Build per-card time intervals in which the nightly rule flags the same holder combinations.

    An interval runs from ``after`` (exclusive) to ``until`` (inclusive); null means unbounded.
    It holds the cumulative ``copies`` and blacklist flag, and the earliest expiry dates so far.
    """
    is_blacklisted = col("listed")
    first_expiry = least("passport_valid_to", "valid_to")
    intervals = (
        documents.holder_combinations_with_blacklist(warehouse)
        .filter(documents.nightly_event_type(max_time).isNotNull())
        .groupBy("card_num", when(~is_blacklisted, first_expiry).alias("after"))
        .agg(
            F.sum("copies").alias("copies"),
            bool_or(is_blacklisted).alias("listed"),
            F.min("passport_valid_to").alias("passport_valid_to"),
            F.min("valid_to").alias("valid_to"),
        )
    )
    card_window = Window.partitionBy("card_num").orderBy("after")
    return intervals.withColumns(
        {
            "until": lead("after").over(card_window),
            "copies": F.sum("copies").over(card_window),
            "listed": bool_or(is_blacklisted).over(card_window),
            "passport_valid_to": F.min("passport_valid_to").over(card_window),
            "valid_to": F.min("valid_to").over(card_window),
        }
    )
