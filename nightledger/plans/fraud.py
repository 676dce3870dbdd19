"""Fraud report jobs and their rules, in nightly and point-in-time variants."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightledger.functions.times import day, moment
from nightledger.operators.joins import repeat_rows
from nightledger.plans.loads import merge_pending
from nightledger.rules import city_hops, documents
from nightledger.rules.documents import FINDING_COLUMNS
from nightledger.rules.holders import with_blacklist_flag
from nightledger.schedule import DEFAULT_FILE_DATE, run_time_for
from nightledger.session import run_concurrently, materialize
from nightledger.sources.inbox import BLACKLIST_FILES, TRANSACTION_FILES
from nightledger.sources.warehouse import Location, Step, TableReader, Warehouse

Rule = Callable[[TableReader, DataFrame, date], DataFrame]

DEFAULT_REPORT_NIGHTS = (date(2024, 2, 28), date(2024, 2, 29))


def document_rule(
    tables: TableReader, transactions: DataFrame, report_date: date
) -> DataFrame:
    """Return nightly report rows of types 1 and 2, one per flagged combination of history rows."""
    holders = documents.holder_combinations_with_blacklist(tables)
    terminals = tables.read("terminals_hist")
    flagged = documents.nightly_findings(
        transactions, holders, terminals, run_time_for(report_date)
    )
    findings = repeat_rows(flagged.select(*FINDING_COLUMNS, "copies"), "copies")
    return _with_report_date(findings, report_date)


def city_hop_rule(
    tables: TableReader, transactions: DataFrame, report_date: date
) -> DataFrame:
    """Return nightly report rows of type 3."""
    return _with_report_date(
        city_hops.nightly_findings(tables, transactions), report_date
    )


# Maps each nightly report rule to the event types it produces.
NIGHTLY_RULES = {
    document_rule: (documents.BAD_PASSPORT, documents.EXPIRED_ACCOUNT),
    city_hop_rule: (city_hops.CITY_HOP,),
}


def append_report(
    step: Step,
    transactions: DataFrame,
    report_date: date,
    rules: Iterable[Rule] = NIGHTLY_RULES,
) -> None:
    """Append each rule's findings to ``fraud_report``, skipping rules already run for the date."""

    def append_findings(rule: Rule) -> None:
        if not step.warehouse.has_finished(_rule_step_name(rule, report_date)):
            step.append("fraud_report", rule(step, transactions, report_date))

    run_concurrently(step.spark, *(partial(append_findings, rule) for rule in rules))


def append_nightly_report(step: Step, report_date: date) -> None:
    """Evaluate both rules against the tables after a nightly load and append their findings.

    Findings reported for the date before its load stay in the table. Only this run's rows are
    registered under the date, so reading the report by day returns just those.
    """
    transactions = step.read("fact_transactions")

    def append_findings(rule: Rule) -> None:
        step.append(
            "fraud_report", rule(step, transactions, report_date), days=[report_date]
        )

    run_concurrently(
        step.spark, *(partial(append_findings, rule) for rule in NIGHTLY_RULES)
    )


def ensure_report(
    warehouse: Warehouse, transactions: DataFrame, report_date: date
) -> None:
    """Append the report for ``report_date`` unless it already exists."""
    if report_date not in warehouse.days("fraud_report"):
        warehouse.run_once(
            _report_step_name(report_date), append_report, transactions, report_date
        )


def fraud_document_expiry(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Report transactions with a blacklisted or expired passport (1) or an expired account (2).

    Effective dates and deletion flags are ignored, so multiple history versions produce duplicate
    findings. Returns the rows appended to the report.
    """
    return _ensure_rule_report(
        Warehouse.open(spark, location), document_rule, file_date
    )


def fraud_city_hop(
    spark: SparkSession, location: Location, file_date: date = DEFAULT_FILE_DATE
) -> DataFrame:
    """Report non-payments in a new city followed by another operation within a day (type 3).

    Returns the rows appended to the report.
    """
    return _ensure_rule_report(
        Warehouse.open(spark, location), city_hop_rule, file_date
    )


def fraud_report_append(
    spark: SparkSession,
    location: Location,
    nights: tuple[date, ...] = DEFAULT_REPORT_NIGHTS,
) -> DataFrame:
    """Backfill the full report for each night that lacks one, and return the whole report table.

    The latest night evaluates all transactions; earlier nights only those up to their own date.
    """
    warehouse = Warehouse.open(spark, location)
    facts = warehouse.read("fact_transactions")
    for night in sorted(nights):
        before_cutoff = col("transaction_date") < moment(night + timedelta(days=1))
        transactions = facts if night == max(nights) else facts.filter(before_cutoff)
        ensure_report(warehouse, transactions, night)
    return warehouse.read("fraud_report")


def fraud_report_increment(spark: SparkSession, location: Location) -> DataFrame:
    """Load all pending facts and report only the resulting new findings of types 1 and 2.

    New transactions are fully evaluated; existing ones only against newly blacklisted passports.
    Returns each new finding once, with the number of report rows as ``added_rows``.
    """
    warehouse = Warehouse.open(spark, location)
    with warehouse.step() as step:
        blacklist_dates, txn_file_dates, holders = run_concurrently(
            spark,
            partial(merge_pending, step, BLACKLIST_FILES),
            partial(merge_pending, step, TRANSACTION_FILES),
            partial(materialize, documents.holder_combinations(warehouse)),
        )
        loaded_dates = blacklist_dates + txn_file_dates
        report_date = max(loaded_dates, default=DEFAULT_FILE_DATE)
        step.replace(
            "fraud_report_increment",
            _get_incremental_findings(step, holders, report_date),
        )
        if loaded_dates:
            new_findings = repeat_rows(
                step.read("fraud_report_increment"), "added_rows"
            )
            step.append("fraud_report", _with_report_date(new_findings, report_date))
    return warehouse.read("fraud_report_increment")


def fraud_documents_as_of(spark: SparkSession, location: Location) -> DataFrame:
    """Return point-in-time findings of types 1 and 2, one row per flagged transaction."""
    warehouse = Warehouse.open(spark, location)
    return documents.as_of_findings(warehouse, warehouse.read("fact_transactions"))


def fraud_city_hop_as_of(spark: SparkSession, location: Location) -> DataFrame:
    """Find non-payments made less than a day after the card's last operation in another city."""
    warehouse = Warehouse.open(spark, location)
    return city_hops.as_of_findings(warehouse, warehouse.read("fact_transactions"))


def _with_report_date(findings: DataFrame, report_date: date) -> DataFrame:
    return findings.withColumn("report_dt", day(report_date))


def _get_incremental_findings(
    step: Step, holders: DataFrame, report_date: date
) -> DataFrame:
    """Return the findings added by the transactions and blacklist entries loaded in this step."""
    terminals = step.read("terminals_hist")
    run_time = run_time_for(report_date)
    get_findings = partial(
        documents.nightly_findings, terminals=terminals, run_time=run_time
    )
    all_holders = with_blacklist_flag(holders, step.read("fact_blacklist"))
    newly_blacklisted = with_blacklist_flag(
        holders, step.written("fact_blacklist")
    ).filter("listed")
    new_txn_findings, new_blacklist_findings = run_concurrently(
        step.spark,
        partial(get_findings, step.written("fact_transactions"), all_holders),
        partial(
            get_findings, step.warehouse.read("fact_transactions"), newly_blacklisted
        ),
    )
    # Existing transactions with an expired passport have already been reported as type 1.
    return (
        new_blacklist_findings.filter("(passport_valid_to < event_dt) IS NOT TRUE")
        .unionByName(new_txn_findings)
        .groupBy(*FINDING_COLUMNS)
        .agg(F.sum("copies").alias("added_rows"))
    )


def _ensure_rule_report(
    warehouse: Warehouse, rule: Rule, report_date: date
) -> DataFrame:
    """Return a rule's report rows for ``report_date``, appending them first if they are missing."""
    is_loaded = report_date in warehouse.days("fraud_report")
    if not is_loaded and not warehouse.has_finished(_report_step_name(report_date)):
        facts = warehouse.read("fact_transactions")
        warehouse.run_once(
            _rule_step_name(rule, report_date),
            append_report,
            facts,
            report_date,
            [rule],
        )
    report = warehouse.read("fraud_report", [report_date] if is_loaded else None)
    matches_rule = col("event_type").isin(*NIGHTLY_RULES[rule])
    return report.filter(matches_rule & (col("report_dt") == day(report_date)))


def _report_step_name(report_date: date) -> str:
    return f"{report_date} report"


def _rule_step_name(rule: Rule, report_date: date) -> str:
    return f"{_report_step_name(report_date)} of types {', '.join(NIGHTLY_RULES[rule])}"
