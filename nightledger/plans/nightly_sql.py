"""DuckDB reference queries for the ``nightly`` jobs."""

from nightledger.model import BANK_DIMENSIONS, TERMINALS
from nightledger.plans.fraud_sql import full_report
from nightledger.plans.loads_sql import blacklist_after_load, transactions_after_load
from nightledger.plans.refreshes_sql import (
    FILE_DATE,
    NEXT_FILE_DATE,
    NEXT_RUN_TIME,
    select_watermark,
    stage_next_source,
    build_refresh_query,
    stage_snapshot,
    stage_source,
)
from nightledger.sources.parsing_sql import build_cte_query

_INITIAL_WATERMARK = "TIMESTAMP '1800-01-01'"


def tables_after_night(from_nothing: bool = False) -> dict[str, str]:
    """Return ``new_<table>`` CTEs for the facts, histories and report after the nightly run."""

    def existing(table: str) -> str:
        return f"(FROM {table} LIMIT 0)" if from_nothing else table

    file_filter = f"file_date = {FILE_DATE}"
    staging_queries = {
        dimension: stage_source(
            dimension,
            _INITIAL_WATERMARK if from_nothing else select_watermark(dimension),
        )
        for dimension in BANK_DIMENSIONS
    } | {TERMINALS: stage_snapshot(FILE_DATE)}
    return {
        "new_fact_blacklist": blacklist_after_load(
            existing("fact_blacklist"), file_filter
        ),
        "new_fact_transactions": transactions_after_load(
            existing("fact_transactions"), file_filter
        ),
        **{
            f"new_{dimension.history}": build_refresh_query(
                dimension, existing(dimension.history), query
            )
            for dimension, query in staging_queries.items()
        },
        "new_fraud_report": full_report("new_fact_transactions", FILE_DATE, "new_"),
    }


def _tables_after_next_night() -> dict[str, str]:
    """Return ``later_<table>`` CTEs for the facts, histories and report after the second run."""
    file_filter = f"file_date = {NEXT_FILE_DATE}"
    staging_queries = {
        dimension: stage_next_source(dimension) for dimension in BANK_DIMENSIONS
    }
    staging_queries[TERMINALS] = stage_snapshot(NEXT_FILE_DATE)
    return {
        "later_fact_blacklist": blacklist_after_load("new_fact_blacklist", file_filter),
        "later_fact_transactions": transactions_after_load(
            "new_fact_transactions", file_filter
        ),
        **{
            f"later_{dimension.history}": build_refresh_query(
                dimension, f"new_{dimension.history}", query, NEXT_RUN_TIME
            )
            for dimension, query in staging_queries.items()
        },
        "later_fraud_report": full_report(
            "later_fact_transactions", NEXT_FILE_DATE, "later_"
        ),
    }


NIGHTLY_REPORT = build_cte_query(tables_after_night(), "SELECT * FROM new_fraud_report")

FIRST_REPORT = build_cte_query(
    tables_after_night(from_nothing=True), "SELECT * FROM new_fraud_report"
)

CONSECUTIVE_REPORTS = build_cte_query(
    tables_after_night() | _tables_after_next_night(),
    """SELECT *, count(*) AS copies
    FROM (FROM new_fraud_report UNION ALL FROM later_fraud_report) GROUP BY ALL""",
)
