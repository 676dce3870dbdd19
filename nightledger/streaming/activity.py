"""Streaming aggregations of terminal and card activity that handle out-of-order transactions."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from nightledger.functions.amounts import total
from nightledger.functions.times import MINUTE, hour_start, moment, seconds_interval
from nightledger.model import SCHEMAS
from nightledger.operators.joins import lookup_join, union_all
from nightledger.operators.sequences import session_bucket, with_session_start
from nightledger.operators.slices import TimeSlices
from nightledger.rules.operations import (
    filter_card_operations,
    card_slices,
    rejected,
    is_successful,
)
from nightledger.sources.warehouse import Location, Step, Warehouse
from nightledger.streaming.feeds import Feed
from nightledger.streaming.runner import (
    collect_distinct_days,
    run_transaction_stream,
    read_batch_state,
    save_batch_state,
)

SESSION_GAP = 30 * MINUTE

_SESSION_SCHEMA = (
    "card_num string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "transactions bigint, rejects bigint"
)


def stream_terminal_hourly(
    spark: SparkSession, location: Location, feed: Feed | None = None
) -> DataFrame:
    """Update and return the hourly transaction count, reject count and approved amount by terminal.

    ``feed`` is the streaming source of transactions.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.declare(
        terminal_hours="terminal string, hour_start timestamp_ntz, transactions bigint, "
        "rejects bigint, approved_amount decimal(28,2)"
    )

    def merge_batch(step: Step, batch: DataFrame) -> None:
        transactions = batch.filter(col("transaction_date").isNotNull())
        days = collect_distinct_days(transactions, "transaction_date")
        increments = transactions.select(
            "terminal",
            hour_start("transaction_date").alias("hour_start"),
            lit(1).alias("transactions"),
            when(rejected(), 1).otherwise(0).alias("rejects"),
            when(is_successful(), col("amount")).alias("approved_amount"),
        )
        hourly_totals = (
            increments.unionByName(step.read("terminal_hours", days))
            .groupBy("terminal", "hour_start")
            .agg(
                F.sum("transactions").alias("transactions"),
                F.sum("rejects").alias("rejects"),
                total("approved_amount").alias("approved_amount"),
            )
        )
        step.replace_days("terminal_hours", hourly_totals, "hour_start", days)

    run_transaction_stream(warehouse, "terminal_hourly", feed, merge_batch)
    return warehouse.read("terminal_hours")


def stream_card_sessions(
    spark: SparkSession, location: Location, feed: Feed | None = None
) -> DataFrame:
    """Incrementally sessionize each card's transactions and return the sessions.

    A gap of more than 30 minutes ends a session, and duplicate rows are counted once. A visits
    table holds one row per session and terminal. Each micro-batch is merged with the visits of the
    sessions it affects, so even a session that never ends is not recomputed from raw transactions.
    ``feed`` is the streaming source of transactions.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.declare(
        session_operations=SCHEMAS["fact_transactions"],
        session_visits=f"{_SESSION_SCHEMA}, terminal string",
        card_sessions=f"{_SESSION_SCHEMA}, terminals bigint",
    )
    run_transaction_stream(warehouse, "card_sessions", feed, _merge_sessions)
    return warehouse.read("card_sessions")


def _merge_sessions(step: Step, batch: DataFrame) -> None:
    incoming, days = save_batch_state(
        step, "session_operations", filter_card_operations(batch)
    )
    if not days:
        return
    new_visits = incoming.subtract(
        read_batch_state(step.warehouse, "session_operations", days)
    ).select(
        "card_num",
        col("transaction_date").alias("started_at"),
        col("transaction_date").alias("ended_at"),
        lit(1).alias("transactions"),
        when(rejected(), 1).otherwise(0).alias("rejects"),
        "terminal",
    )
    affected_sessions = _find_mergeable_sessions(
        step.read("card_sessions"), incoming, min(days)
    )
    days |= collect_distinct_days(affected_sessions, "started_at")

    session_keys = ["card_num", "started_at"]
    stored = step.read("session_visits", days)
    old_visits = lookup_join(
        stored.drop("ended_at"), affected_sessions, session_keys, "inner"
    )
    event_times = union_all(
        [incoming, stored.withColumnRenamed("started_at", "transaction_date")]
    )
    visits = _sessionize(new_visits.unionByName(old_visits), card_slices(event_times))
    unchanged = lookup_join(
        stored, affected_sessions.select(session_keys), session_keys, "left_anti"
    )
    step.replace_days(
        "session_visits", visits.unionByName(unchanged), "started_at", days
    )

    terminal_count = count("terminal").alias("terminals")
    sessions = (
        step.read("session_visits", days)
        .groupBy(session_keys)
        .agg(*_session_aggregates(), terminal_count)
    )
    step.replace_days("card_sessions", sessions, "started_at", days)


def _find_mergeable_sessions(
    sessions: DataFrame, incoming: DataFrame, first_day: date
) -> DataFrame:
    """Return stored sessions that incoming transactions for the same card may extend or merge."""
    gap = seconds_interval(SESSION_GAP)
    time_bounds = incoming.groupBy("card_num").agg(
        (F.min("transaction_date") - gap).alias("reach_from"),
        (F.max("transaction_date") + gap).alias("reach_to"),
    )
    recent_sessions = sessions.filter(col("ended_at") >= moment(first_day) - gap)
    overlaps = expr("ended_at >= reach_from AND started_at <= reach_to")
    return lookup_join(
        recent_sessions, time_bounds, "card_num", "left_semi", overlaps
    ).select("card_num", "started_at", "ended_at")


def _sessionize(visits: DataFrame, slices: TimeSlices) -> DataFrame:
    """Assign visits to sessions and aggregate to one row per session and terminal.

    To limit skew, hot cards are pre-aggregated into half-hour buckets. Only the buckets are sorted,
    and their session starts are then joined back to the rows.
    """
    assign_sessions = partial(
        with_session_start,
        key="card_num",
        first="started_at",
        last="ended_at",
        gap=SESSION_GAP,
    )
    regular, hot = slices.split(visits, "card_num")
    sessionized_dfs = [assign_sessions(regular)]
    if hot is not None:
        bucket_keys = ["card_num", "bucket"]
        hot = hot.withColumn("bucket", session_bucket("started_at", SESSION_GAP))
        buckets = hot.groupBy(bucket_keys).agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
        )
        sessionized_dfs.append(
            lookup_join(
                hot,
                assign_sessions(buckets).select(*bucket_keys, "session_start"),
                bucket_keys,
            )
        )
    visit_keys = ["card_num", col("session_start").alias("started_at"), "terminal"]
    return union_all(
        df.groupBy(*visit_keys).agg(*_session_aggregates()) for df in sessionized_dfs
    )


def _session_aggregates() -> list[Column]:
    return [
        F.max("ended_at").alias("ended_at"),
        F.sum("transactions").alias("transactions"),
        F.sum("rejects").alias("rejects"),
    ]
