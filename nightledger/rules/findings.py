"""Combined findings from all point-in-time rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightledger.operators.joins import union_all
from nightledger.operators.timeline import TimelineChain
from nightledger.rules import city_hops, documents
from nightledger.session import run_concurrently, materialize
from nightledger.sources.warehouse import TableReader


def all_findings(
    tables: TableReader, transactions: DataFrame, holders: TimelineChain | None = None
) -> DataFrame:
    """Return findings of all three types; a transaction flagged by both rules yields two rows."""
    common_cols = ("transaction_id", "event_dt", "card_num", "event_type", "amount")
    # Materialize the small city-hop result while the document rule is processing the histories.
    findings_per_rule = run_concurrently(
        tables.spark,
        lambda: documents.as_of_findings(tables, transactions, holders).select(
            *common_cols
        ),
        lambda: materialize(
            city_hops.as_of_findings(tables, transactions).select(*common_cols)
        ),
    )
    return union_all(findings_per_rule)
