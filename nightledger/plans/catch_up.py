"""Nightly processing of any number of pending nights, using the point-in-time rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from nightledger.functions.times import DAY, OPEN_END, day, moment, seconds_interval
from nightledger.functions.versions import is_open
from nightledger.model import BANK_DIMENSIONS, TERMINALS
from nightledger.operators.facts import new_blacklist_entries, new_transactions
from nightledger.operators.joins import lookup_join, union_all
from nightledger.operators.sync import apply_changes, changes_from_snapshots
from nightledger.operators.timeline import TimelineChain
from nightledger.plans.syncs import merge_source
from nightledger.rules.documents import holder_combinations, build_holder_timeline
from nightledger.rules.findings import all_findings
from nightledger.schedule import DEFAULT_FILE_DATE
from nightledger.session import run_concurrently, materialize
from nightledger.sources.inbox import (
    BLACKLIST_FILES,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    FileKind,
    complete_nights,
    record_consumed,
    read_rows_for_dates,
)
from nightledger.sources.parsing import (
    parse_blacklist,
    parse_terminals,
    stage_transactions,
)
from nightledger.sources.snapshots import (
    quarantine_late_snapshots,
    get_on_time_snapshot_dates,
)
from nightledger.sources.warehouse import Location, Step, Warehouse

# This step records the warehouse version up to which all findings are published.
_ALL_EVALUATED_STEP = "all transactions judged"


class _Backlog(NamedTuple):
    """Staged changes for all pending nights, computed in one pass over the stored tables."""

    transactions: DataFrame
    listings: DataFrame
    terminal_changes: DataFrame
    rejected: DataFrame


def nightly_catch_up(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Process every pending night with a complete set of files and return ``fraud_findings``.

    The source tables are synced once, at the run time of ``file_date``. Then each night loads its
    files and publishes any new point-in-time findings, all in one step.
    Files already loaded by other jobs are skipped, but their night is still evaluated.
    Incomplete nights stay pending, and an interrupted run resumes at the first unfinished night.
    """
    warehouse = Warehouse.open(spark, location)
    sync = partial(
        warehouse.run_once, f"{file_date} sources synced", _sync_sources, file_date
    )
    _, ready = run_concurrently(spark, sync, partial(complete_nights, warehouse))
    processed = warehouse.days("fraud_findings")
    nights = {night: kinds for night, kinds in ready.items() if night not in processed}
    if not nights:
        return warehouse.read("fraud_findings")

    backlog, holders = run_concurrently(
        spark,
        partial(_stage_backlog, warehouse, nights),
        lambda: build_holder_timeline(warehouse).materialized(),
    )
    # Any other warehouse change, such as the sync, can affect any finding and needs a full pass.
    is_up_to_date = warehouse.has_finished(_ALL_EVALUATED_STEP, warehouse.version)
    incremental_nights = list(nights)[0 if is_up_to_date else 1 :]
    is_incremental = col("file_date").isin([day(night) for night in incremental_nights])
    affected_cards = materialize(
        _affected_cards(warehouse, backlog).filter(is_incremental)
    )
    affected_txns = materialize(
        _affected_transactions(warehouse, backlog, affected_cards)
    )
    for night, kinds in nights.items():
        with warehouse.step(_ALL_EVALUATED_STEP, warehouse.version + 1) as step:
            _load_night(step, backlog, night, kinds)
            if night not in incremental_nights:
                findings = _get_unpublished_findings(
                    step, holders, step.read("fact_transactions")
                )
            elif kinds:
                cards = _filter_by_file_date(affected_cards, night)
                findings = _get_unpublished_findings(
                    step, holders, _filter_by_file_date(affected_txns, night), cards
                )
            else:
                findings = step.read("fraud_findings").limit(0)
            step.append(
                "fraud_findings",
                findings.withColumn("report_dt", day(night)),
                days=[night],
            )
    return warehouse.read("fraud_findings")


def _sync_sources(step: Step, file_date: date) -> None:
    syncs = (
        partial(merge_source, step, dimension, file_date)
        for dimension in BANK_DIMENSIONS
    )
    run_concurrently(step.spark, *syncs)


def _stage_backlog(
    warehouse: Warehouse, nights: Mapping[date, Sequence[FileKind]]
) -> _Backlog:
    def get_pending_dates(kind: FileKind) -> list[date]:
        return [night for night, kinds in nights.items() if kind in kinds]

    dates = get_on_time_snapshot_dates(warehouse, get_pending_dates(TERMINAL_FILES))
    lines = stage_transactions(
        read_rows_for_dates(
            warehouse, TRANSACTION_FILES, get_pending_dates(TRANSACTION_FILES)
        )
    )
    blacklist = parse_blacklist(
        read_rows_for_dates(
            warehouse, BLACKLIST_FILES, get_pending_dates(BLACKLIST_FILES)
        )
    )
    snapshots = parse_terminals(read_rows_for_dates(warehouse, TERMINAL_FILES, dates))
    backlog = _Backlog(
        new_transactions(lines.good, warehouse.read("fact_transactions")),
        new_blacklist_entries(blacklist.good, warehouse.read("fact_blacklist")),
        changes_from_snapshots(
            warehouse.read("terminals_hist"), snapshots.good, TERMINALS, dates
        ),
        union_all(parsed.rejected for parsed in (lines, blacklist, snapshots)),
    )
    writes = (partial(materialize, df) for df in backlog)
    return _Backlog(*run_concurrently(warehouse.spark, *writes))


def _affected_cards(warehouse: Warehouse, backlog: _Backlog) -> DataFrame:
    """Return the cards to re-evaluate per night, with ``since`` as the start of their lookback
    window. The window includes one extra day to determine each card's previous city."""
    holders = holder_combinations(warehouse).select("card_num", "passport_num")
    blacklisted = lookup_join(holders, backlog.listings, "passport_num", "inner")
    card_events = union_all(
        [
            backlog.transactions,
            blacklisted.withColumn(
                "transaction_date", col("entry_dt").cast("timestamp_ntz")
            ),
            _transactions_at_changed_terminals(warehouse, backlog),
        ]
    )
    since = F.min("transaction_date") - seconds_interval(DAY)
    return (
        card_events.groupBy("file_date", "card_num").agg(since.alias("since")).dropna()
    )


def _transactions_at_changed_terminals(
    warehouse: Warehouse, backlog: _Backlog
) -> DataFrame:
    changes = backlog.terminal_changes.selectExpr(
        "terminal_id", "date(effective_from) AS file_date", "effective_from AS time"
    )
    # Once the open row is closed, a row with the same start and a later end can take precedence.
    closed_rows = warehouse.read(TERMINALS.history).filter(~is_open())
    ends_later = col("effective_to") >= col("time") - seconds_interval(1)
    overlaps = lookup_join(closed_rows, changes, "terminal_id", "inner", ends_later)
    terminals = materialize(
        changes.unionByName(
            overlaps.selectExpr("terminal_id", "file_date", "effective_from AS time")
        )
        .groupBy(col("terminal_id").alias("terminal"), "file_date")
        .agg(F.min("time").alias("since"))
    )
    all_txns = union_all(
        [warehouse.read("fact_transactions"), backlog.transactions.drop("file_date")]
    )
    txn_time = col("transaction_date")
    recent_txns = all_txns.filter(txn_time >= terminals.agg(F.min("since")).scalar())
    return lookup_join(
        recent_txns, terminals, "terminal", "inner", txn_time >= col("since")
    )


def _affected_transactions(
    warehouse: Warehouse, backlog: _Backlog, cards: DataFrame
) -> DataFrame:
    """Return the recent transactions of each night's affected cards, as loaded by that night.

    One join covers all nights, so the stored facts are shuffled once regardless of backlog size.
    """
    stored_txns = warehouse.read("fact_transactions")
    all_txns = union_all(
        [stored_txns, backlog.transactions.withColumnRenamed("file_date", "loaded_on")]
    )
    recent_txns = all_txns.filter(
        col("transaction_date") >= cards.agg(F.min("since")).scalar()
    )
    in_scope = expr(
        "transaction_date >= since AND (loaded_on IS NULL OR loaded_on <= file_date)"
    )
    matched_txns = lookup_join(recent_txns, cards, "card_num", "inner", in_scope)
    return matched_txns.select(*stored_txns.columns, "file_date")


def _filter_by_file_date(df: DataFrame, night: date) -> DataFrame:
    return df.filter(col("file_date") == day(night)).drop("file_date")


def _get_unpublished_findings(
    step: Step,
    holders: TimelineChain,
    transactions: DataFrame,
    cards: DataFrame | None = None,
) -> DataFrame:
    """Return unpublished findings for all transactions, or for the recent ones of ``cards``."""
    published = step.read("fraud_findings").drop("report_dt")
    if cards is not None:
        published = _filter_by_cards(published, "event_dt", cards)
    return (
        all_findings(step, transactions, holders)
        .select(published.columns)
        .subtract(published)
    )


def _filter_by_cards(df: DataFrame, time_col: str, cards: DataFrame) -> DataFrame:
    recent = df.filter(col(time_col) >= cards.agg(F.min("since")).scalar())
    return lookup_join(
        recent, cards, "card_num", "left_semi", col(time_col) >= col("since")
    )


def _load_night(
    step: Step, backlog: _Backlog, night: date, kinds: Sequence[FileKind]
) -> None:
    matches_night = col("file_date") == day(night)
    if TERMINAL_FILES in kinds and quarantine_late_snapshots(step, [night]):
        changes = backlog.terminal_changes.filter(
            col("effective_from") == moment(night)
        )
        new_versions = changes.withColumn("effective_to", moment(OPEN_END))
        history = apply_changes(step.read(TERMINALS.history), new_versions, TERMINALS)
        step.replace(TERMINALS.history, history, days=[night])
    if TRANSACTION_FILES in kinds:
        step.append(
            "fact_transactions",
            backlog.transactions.filter(matches_night),
            days=[night],
        )
    if BLACKLIST_FILES in kinds:
        step.append("fact_blacklist", backlog.listings.filter(matches_night))
    file_names = [kind.file_name(night) for kind in kinds]
    step.append(
        "quarantine", backlog.rejected.filter(col("file_name").isin(file_names))
    )
    record_consumed(step, [night], *kinds)
