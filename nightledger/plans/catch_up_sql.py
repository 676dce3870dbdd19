"""DuckDB SQL equivalent of the ``catch_up`` job, re-evaluating all transactions every night."""

from nightledger.model import BANK_DIMENSIONS
from nightledger.plans.fraud_sql import document_findings, hop_findings
from nightledger.plans.loads_sql import blacklist_after_load, transactions_after_load
from nightledger.plans.syncs_sql import sync_with_snapshot, sync_with_source
from nightledger.sources.parsing_sql import (
    BLACKLIST_SHEETS,
    MAX_BACKLOG_NIGHTS,
    TERMINAL_SHEETS,
    TRANSACTION_LINES,
    build_cte_query,
    nth_date,
)

_FINDING_COLUMNS = "transaction_id, event_dt, card_num, event_type"


def _build_published_findings_query() -> str:
    sources = (TRANSACTION_LINES, TERMINAL_SHEETS, BLACKLIST_SHEETS)
    ctes = {
        "nights": " INTERSECT ".join(
            f"SELECT file_date FROM {source}" for source in sources
        ),
        "terminals_0": "FROM terminals_hist",
        **{f"synced_{dim.history}": sync_with_source(dim) for dim in BANK_DIMENSIONS},
    }
    finding_queries = []
    for night_no in range(1, MAX_BACKLOG_NIGHTS + 1):
        night = nth_date("nights", night_no - 1)
        date_filter = f"file_date <= {night} AND file_date IN (FROM nights)"
        transactions, blacklist = f"transactions_{night_no}", f"blacklist_{night_no}"
        ctes[transactions] = transactions_after_load("fact_transactions", date_filter)
        ctes[blacklist] = blacklist_after_load("fact_blacklist", date_filter)
        ctes[f"terminals_{night_no}"] = sync_with_snapshot(
            f"terminals_{night_no - 1}", night
        )
        finding_queries += [
            f"SELECT {_FINDING_COLUMNS}, {night} AS night FROM ({findings})"
            for findings in (
                document_findings(transactions, blacklist, "synced_"),
                hop_findings(transactions, f"terminals_{night_no}"),
            )
        ]
    query = f"""SELECT {_FINDING_COLUMNS}, min(night) AS report_dt FROM ({" UNION ALL ".join(finding_queries)})
    WHERE night IS NOT NULL GROUP BY {_FINDING_COLUMNS}"""
    return build_cte_query(ctes, query)


PUBLISHED_FINDINGS = _build_published_findings_query()
