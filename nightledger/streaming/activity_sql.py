"""DuckDB reference queries for the ``activity`` jobs' results after all input is processed."""

from nightledger.plans.patterns_sql import DISTINCT_OPERATIONS

TERMINAL_HOURS = """
SELECT terminal, date_trunc('hour', transaction_date) AS hour_start, count(*) AS transactions,
    count(*) FILTER (oper_result = 'REJECT') AS rejects,
    coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS approved_amount
FROM fact_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

CARD_SESSIONS = f"""
WITH marked AS (
    SELECT *, transaction_date > lag(transaction_date) OVER (
        PARTITION BY card_num ORDER BY transaction_date) + INTERVAL 30 MINUTES AS opens
    FROM {DISTINCT_OPERATIONS}),
numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY card_num ORDER BY transaction_date) AS number
    FROM marked)
SELECT card_num, min(transaction_date) AS started_at, max(transaction_date) AS ended_at,
    count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejects,
    count(DISTINCT terminal) AS terminals
FROM numbered GROUP BY card_num, number
"""
