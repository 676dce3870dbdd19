"""DuckDB reference queries for the exactly reproducible outputs of the ``models`` jobs."""

CARD_FEATURES = """
SELECT card_num, ln(count(*)) AS log_count, avg(ln(1 + abs(amount))) AS mean_log_amount,
    count(*) FILTER (oper_type IN ('WITHDRAW', 'DEPOSIT')) / count(*) AS cash_share,
    count(*) FILTER (hour(transaction_date) < 6) / count(*) AS night_share
FROM fact_transactions
WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
GROUP BY card_num
"""
