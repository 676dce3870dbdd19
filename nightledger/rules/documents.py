"""Event types 1 and 2: a blacklisted or expired passport, and an expired account.

The nightly variant evaluates a transaction once per combination of history rows, regardless of
their effective dates and flags. The point-in-time variant evaluates it once, against the versions
in effect at the transaction time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from nightledger.functions.text import NAME_PARTS, bare_card, full_name
from nightledger.functions.times import DAY, moment, seconds_interval
from nightledger.model import ACCOUNTS, CARDS, CLIENTS, Dimension
from nightledger.operators.joins import lookup_join
from nightledger.operators.timeline import Timeline, TimelineChain
from nightledger.rules.holders import listings, with_blacklist_flag
from nightledger.session import run_concurrently, materialize
from nightledger.sources.warehouse import TableReader

# Values of event_type.
BAD_PASSPORT = "1"
EXPIRED_ACCOUNT = "2"

FINDING_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type")


def nightly_event_type(event_time: Column) -> Column:
    """Return the event type under the nightly rule, or null if there is no violation.

    Blacklist entries apply regardless of date, and a document expires at the start of its last day.
    """
    return when(
        col("listed") | (col("passport_valid_to") < event_time), BAD_PASSPORT
    ).when(col("valid_to") < event_time, EXPIRED_ACCOUNT)


def as_of_event_type(event_time: Column) -> Column:
    """Return the event type under the point-in-time rule, or null if there is no violation.

    Blacklist entries apply from their entry date, and a document is valid through its last day.
    """
    day_before = event_time - seconds_interval(DAY)
    is_blacklisted = col("listed_on") <= event_time.cast("date")
    return when(
        is_blacklisted | (col("passport_valid_to") <= day_before), BAD_PASSPORT
    ).when(col("valid_to") <= day_before, EXPIRED_ACCOUNT)


def evaluate_with_postdated_split(
    transactions: DataFrame,
    evaluate: Callable[[DataFrame, Column], DataFrame],
    run_time: datetime | None = None,
) -> DataFrame:
    """Apply ``evaluate(batch, latest)`` to regular and postdated transactions; union the results.

    ``latest`` is an upper bound on the batch's transaction times. An invalid document never
    becomes valid again, so ``evaluate`` can prune from its join all holders still valid at
    ``latest``. Transactions dated after ``run_time`` (by default, one day from now) are selected
    by a pushed-down filter and evaluated separately, so that one outlier date cannot inflate the
    join for the rest. The choice of cutoff does not affect the findings.
    """
    event_time = col("transaction_date")
    cutoff = moment(run_time or datetime.now() + timedelta(1))
    regular = transactions.filter(event_time.isNull() | (event_time <= cutoff))
    postdated = transactions.filter(event_time > cutoff)

    def get_max_event_time(batch: DataFrame) -> Column:
        return batch.agg(F.max(event_time)).scalar()

    evaluated, n_postdated = run_concurrently(
        transactions.sparkSession,
        partial(evaluate, regular, cutoff if run_time else get_max_event_time(regular)),
        postdated.count,
    )
    return (
        evaluated.unionByName(evaluate(postdated, get_max_event_time(postdated)))
        if n_postdated
        else evaluated
    )


def holder_combinations(tables: TableReader) -> DataFrame:
    """Return each card's combinations of card, account and client rows, counted in ``copies``.

    History rows with identical values are aggregated before the join, so repeated versions and
    tombstones multiply the count instead of fanning out the rows.
    """
    cards = _count_by(tables.read("cards_hist"), "cards", bare_card(), "account")
    accounts = _count_by(
        tables.read("accounts_hist"),
        "accounts",
        "account",
        "valid_to",
        col("client").alias("client_id"),
    )
    clients = _count_by(
        tables.read("clients_hist"),
        "clients",
        "client_id",
        "passport_num",
        "passport_valid_to",
        "phone",
        *NAME_PARTS,
    )
    joined = lookup_join(
        lookup_join(cards, accounts, "account", "inner"), clients, "client_id"
    )
    row_count = expr("cards * accounts * coalesce(clients, 1)")
    return joined.withColumns({"fio": full_name(), "copies": row_count}).drop(
        "account", "client_id", "cards", "accounts", "clients", *NAME_PARTS
    )


def with_terminal_row_count(df: DataFrame, terminals: DataFrame) -> DataFrame:
    """Add ``terminal_rows``: the row's fan-out in a left join with the terminal history."""
    counts = _count_by(terminals, "terminal_rows", col("terminal_id").alias("terminal"))
    return lookup_join(df, counts, "terminal").fillna({"terminal_rows": 1})


def nightly_findings(
    transactions: DataFrame,
    holders: DataFrame,
    terminals: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return the nightly findings, each with its row count in ``copies``.

    ``holders`` contains the holder combinations with their blacklist flag. Transactions that are
    not postdated are joined only to the holders that are invalid by ``run_time``.
    """
    event_time = col("transaction_date")
    event_type = nightly_event_type(event_time)

    def evaluate(batch: DataFrame, latest: Column) -> DataFrame:
        invalid_holders = materialize(
            holders.filter(nightly_event_type(latest).isNotNull())
        )
        return lookup_join(
            batch, invalid_holders, "card_num", "inner", event_type.isNotNull()
        )

    flagged = evaluate_with_postdated_split(transactions, evaluate, run_time)
    return with_terminal_row_count(flagged, terminals).withColumns(
        {
            "event_dt": event_time,
            "passport": col("passport_num"),
            "event_type": event_type,
            "copies": col("copies") * col("terminal_rows"),
        }
    )


def holder_combinations_with_blacklist(tables: TableReader) -> DataFrame:
    return with_blacklist_flag(
        holder_combinations(tables), tables.read("fact_blacklist")
    )


def build_holder_timeline(tables: TableReader) -> TimelineChain:
    """Build the timeline chain from card to account to client, including document details."""

    def make_timeline_task(
        dimension: Dimension, **attributes: str
    ) -> Callable[[], Timeline]:
        return partial(
            Timeline.of, tables.read(dimension.history), dimension, **attributes
        )

    cards, accounts, clients = run_concurrently(
        tables.spark,
        make_timeline_task(CARDS, account="account"),
        make_timeline_task(ACCOUNTS, valid_to="valid_to", client_id="client"),
        make_timeline_task(
            CLIENTS, passport_num="passport_num", passport_valid_to="passport_valid_to"
        ),
    )
    return TimelineChain.of(card_num=cards, account=accounts, client_id=clients)


def build_holder_timeline_with_blacklist(
    tables: TableReader, holders: TimelineChain | None = None
) -> TimelineChain:
    blacklist = listings(tables.read("fact_blacklist"))
    return (holders or build_holder_timeline(tables)).with_details(
        blacklist, "passport_num"
    )


def judge_until(
    holders: TimelineChain, transactions: DataFrame, latest: Column
) -> DataFrame:
    """Evaluate transactions dated no later than ``latest``, as in ``evaluate_as_of``.

    ``holders`` is the result of ``build_holder_timeline_with_blacklist``.
    """
    return (
        holders.materialized(needed=as_of_event_type(latest).isNotNull())
        .join(transactions, "transaction_date")
        .withColumn("event_type", as_of_event_type(col("transaction_date")))
    )


def evaluate_as_of(
    tables: TableReader, transactions: DataFrame, holders: TimelineChain | None = None
) -> DataFrame:
    """Add ``event_type`` to every transaction (null if valid) and the holder to flagged ones."""
    evaluate = partial(
        judge_until, build_holder_timeline_with_blacklist(tables, holders)
    )
    return evaluate_with_postdated_split(transactions, evaluate)


def as_of_findings(
    tables: TableReader, transactions: DataFrame, holders: TimelineChain | None = None
) -> DataFrame:
    """Return one row per transaction flagged by the point-in-time rule."""
    # Every finding has an account; the explicit filter lets Spark rewrite the outer join as inner.
    return (
        evaluate_as_of(tables, transactions, holders)
        .filter("account IS NOT NULL AND event_type IS NOT NULL")
        .selectExpr(
            "transaction_id",
            "transaction_date AS event_dt",
            "amount",
            "card_num",
            "terminal",
            "client_id",
            "passport_num AS passport",
            "event_type",
        )
    )


def _count_by(df: DataFrame, name: str, *columns: Column | str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias(name))
