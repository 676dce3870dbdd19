"""DuckDB SQL equivalents of the ``desk`` jobs."""

from nightledger.plans.fraud_sql import (
    DOCUMENT_FINDINGS,
    HOP_FINDINGS,
    flagged_combinations,
    evaluate_as_of,
)
from nightledger.plans.point_in_time_sql import with_terminal

CLIENT_CARDS = """(
    SELECT DISTINCT client AS client_id, trim(card_num, ' ') AS card_num
    FROM bank_cards JOIN bank_accounts USING (account))"""

_FINDINGS = f"(({DOCUMENT_FINDINGS}) UNION ALL BY NAME ({HOP_FINDINGS}))"

DAILY_SUMMARY = f"""
SELECT event_day, event_type, count(*) AS findings, count(DISTINCT card_num) AS cards,
    count(DISTINCT card_num) FILTER (event_day = first_day) AS new_cards,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM (SELECT *, event_dt::DATE AS event_day,
        min(event_dt::DATE) OVER (PARTITION BY card_num, event_type) AS first_day
    FROM {_FINDINGS})
GROUP BY 1, 2
"""

CASES = f"""
WITH marked AS (
    SELECT *, event_dt > lag(event_dt) OVER (PARTITION BY card_num ORDER BY event_dt)
        + INTERVAL 72 HOURS AS opens FROM {_FINDINGS}),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_num ORDER BY event_dt) AS case_no
    FROM marked)
SELECT card_num, min(event_dt) AS opened_at, max(event_dt) AS last_at, count(*) AS findings,
    string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS event_types,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM numbered GROUP BY card_num, case_no
"""

RULE_COMPARISON = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS number FROM fact_transactions),
nightly AS (
    SELECT number, min(event_type) AS gravest, count(*) AS reported
    FROM {flagged_combinations("numbered")} GROUP BY number)
SELECT coalesce(gravest, 'none') AS nightly_type, coalesce(event_type, 'none') AS as_of_type,
    count(*) AS transactions, coalesce(sum(reported), 0)::BIGINT AS report_rows
FROM {evaluate_as_of("numbered")} LEFT JOIN nightly USING (number) GROUP BY 1, 2
"""

TERMINAL_RANKING = f"""
SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY findings DESC, terminal))::INTEGER AS place,
    terminal, transactions, findings, findings / transactions AS finding_rate
FROM (SELECT city, terminal, count(*) AS transactions, count(event_type) AS findings
    FROM {with_terminal(evaluate_as_of("fact_transactions"))} WHERE city IS NOT NULL GROUP BY 1, 2)
WHERE findings > 0 QUALIFY place <= 10
"""

HOP_ROUTES = f"""
SELECT previous_city, city, count(*) AS hops, count(DISTINCT card_num) AS cards,
    min(seconds_since) AS min_seconds, median(seconds_since::DOUBLE) AS median_seconds,
    count(*) FILTER (seconds_since < 3600) AS within_hour
FROM ({HOP_FINDINGS}) GROUP BY 1, 2
"""

BLACKLIST_EXPOSURE = f"""
SELECT client_id, passport_num, listed_on, count(DISTINCT card_num) AS cards,
    count(*) FILTER (transaction_date::DATE < listed_on) AS before_listing,
    count(transaction_date) - before_listing AS since_listing,
    coalesce(sum(if(transaction_date::DATE < listed_on, NULL, amount)), 0)::DECIMAL(28, 2)
        AS amount_since
FROM bank_clients
JOIN (SELECT passport_num, min(entry_dt) AS listed_on FROM fact_blacklist GROUP BY 1)
    USING (passport_num)
LEFT JOIN {CLIENT_CARDS} USING (client_id)
LEFT JOIN (FROM fact_transactions WHERE oper_result = 'SUCCESS' AND transaction_date IS NOT NULL)
    USING (card_num)
GROUP BY 1, 2, 3
"""

EXPIRING_DOCUMENTS = """
WITH cards AS (SELECT card_num, valid_to, client AS client_id
    FROM bank_cards JOIN bank_accounts USING (account))
SELECT d.*, (SELECT count(*) FROM fact_transactions t
    WHERE t.card_num = trim(d.card_num, ' ') AND transaction_date >= TIMESTAMP '2024-02-01')
    AS recent_transactions
FROM (SELECT card_num, 'account' AS document, client_id, valid_to AS expires_at FROM cards
    UNION ALL SELECT card_num, 'passport', client_id, passport_valid_to
    FROM cards JOIN bank_clients USING (client_id)) d
WHERE expires_at >= TIMESTAMP '2024-03-02' AND expires_at < TIMESTAMP '2024-04-01'
"""
