"""DuckDB reference queries for the jobs in ``point_in_time``."""

from nightledger.model import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTION_COLUMNS,
    Dimension,
)
from nightledger.plans.syncs_sql import order_by_precedence


def select_version_as_of(
    dimension: Dimension, key: str, as_of: str, history: str | None = None
) -> str:
    """Build a correlated subquery for the history row in effect for ``key`` at ``as_of``."""
    stored_key = (
        f"trim(h.{dimension.key}, ' ')" if dimension is CARDS else f"h.{dimension.key}"
    )
    return f"""(FROM {history or dimension.history} h
        WHERE {stored_key} = {key} AND {as_of} BETWEEN h.effective_from AND h.effective_to
        {order_by_precedence(dimension)} LIMIT 1)"""


def _join_as_of(dimension: Dimension, key: str, history: str, alias: str) -> str:
    subquery = select_version_as_of(dimension, key, "t.transaction_date", history)
    return (
        f"LEFT JOIN LATERAL (FROM {subquery} WHERE deleted_flg <> 'Y') {alias} ON true"
    )


def with_holder(transactions: str, prefix: str = "") -> str:
    """Build an as-of join of transactions to holders, using history tables with this prefix."""
    return f"""(
    SELECT t.*, c.deleted_flg IS NOT NULL AS card_in_force, c.account, a.valid_to,
        a.client AS client_id, p.passport_num, p.passport_valid_to, p.phone
    FROM {transactions} t
    {_join_as_of(CARDS, "t.card_num", f"{prefix}cards_hist", "c")}
    {_join_as_of(ACCOUNTS, "c.account", f"{prefix}accounts_hist", "a")}
    {_join_as_of(CLIENTS, "a.client", f"{prefix}clients_hist", "p")})"""


def with_terminal(transactions: str, terminals: str = "terminals_hist") -> str:
    return f"""(
    SELECT t.*, m.terminal_type, m.terminal_city AS city
    FROM {transactions} t {_join_as_of(TERMINALS, "t.terminal", terminals, "m")})"""


CARD_PORTFOLIO = f"""
WITH cards AS (
    SELECT DISTINCT trim(card_num, ' ') AS card_num, TIMESTAMP '2024-02-01' AS transaction_date
    FROM cards_hist)
SELECT card_num, account, valid_to, client_id, passport_num, passport_valid_to, phone
FROM {with_holder("cards")} WHERE card_in_force
"""

CARD_OWNERSHIP = """
WITH shared AS (
    SELECT DISTINCT trim(card_num, ' ') AS card_num, client AS client_id,
        greatest(c.effective_from, a.effective_from) AS since,
        least(c.effective_to, a.effective_to) AS till
    FROM cards_hist c JOIN accounts_hist a USING (account)
    WHERE c.deleted_flg = 'N' AND c.effective_from <= c.effective_to
        AND a.deleted_flg = 'N' AND a.effective_from <= a.effective_to
        AND client IS NOT NULL AND since <= till),
starts AS (
    FROM shared p ANTI JOIN shared q ON (p.card_num, p.client_id) = (q.card_num, q.client_id)
        AND q.since < p.since AND q.till >= p.since - INTERVAL 1 SECOND),
ends AS (
    FROM shared p ANTI JOIN shared q ON (p.card_num, p.client_id) = (q.card_num, q.client_id)
        AND q.till > p.till AND q.since <= p.till + INTERVAL 1 SECOND)
SELECT card_num, client_id, starts.since AS owned_from, min(ends.till)::VARCHAR AS owned_to
FROM starts JOIN ends USING (card_num, client_id) WHERE ends.till >= starts.since GROUP BY 1, 2, 3
"""

ENRICHED_TRANSACTIONS = f"""
SELECT {", ".join(TRANSACTION_COLUMNS)}, account, client_id, passport_num, terminal_type,
    city AS terminal_city
FROM {with_terminal(with_holder("fact_transactions"))}
"""

TURNOVER_ROLLUP = f"""
SELECT (3 - grouping(month_start) - grouping(city) - grouping(oper_type))::INTEGER AS group_level,
    month_start, city, oper_type, count(*) AS transactions, count(DISTINCT card_num) AS cards,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month_start
    FROM {with_terminal("fact_transactions")})
WHERE oper_result = 'SUCCESS' AND transaction_date IS NOT NULL
GROUP BY ROLLUP (month_start, city, oper_type) HAVING count(*) > 0
"""
