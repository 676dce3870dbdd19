"""DuckDB reference queries for the jobs in ``patterns``."""

from nightledger.model import CARDS, TERMINALS
from nightledger.plans.desk_sql import CLIENT_CARDS
from nightledger.plans.fraud_sql import HOP_FINDINGS
from nightledger.plans.point_in_time_sql import select_version_as_of

DISTINCT_OPERATIONS = """(
    SELECT DISTINCT * FROM fact_transactions
    WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL)"""

AMOUNT_GUESSES = f"""
SELECT card_num, transaction_id, transaction_date AS event_dt, amount,
    lag(transaction_date, 3) OVER trail AS first_try_at, lag(amount, 3) OVER trail AS first_amount
FROM {DISTINCT_OPERATIONS}
WINDOW trail AS (PARTITION BY card_num
    ORDER BY transaction_date, transaction_id, amount, oper_result)
QUALIFY oper_result = 'SUCCESS' AND first_try_at >= event_dt - INTERVAL 20 MINUTES
    AND lag(oper_result, 1) OVER trail = 'REJECT' AND lag(amount, 1) OVER trail > amount
    AND lag(oper_result, 2) OVER trail = 'REJECT'
    AND lag(amount, 2) OVER trail > lag(amount, 1) OVER trail
    AND lag(oper_result, 3) OVER trail = 'REJECT' AND first_amount > lag(amount, 2) OVER trail
"""

VELOCITY_ALERTS = f"""
SELECT card_num, transaction_date::DATE AS txn_day, max(hour_count) AS peak_count,
    first(transaction_date ORDER BY hour_count DESC, transaction_date) AS peak_at,
    count(*) AS alert_rows
FROM (SELECT *, count(*) OVER (PARTITION BY card_num ORDER BY transaction_date
        RANGE BETWEEN INTERVAL 3599 SECONDS PRECEDING AND CURRENT ROW) AS hour_count
    FROM {DISTINCT_OPERATIONS})
WHERE hour_count >= 10 GROUP BY 1, 2
"""

USES_AFTER_DELETION = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, t.{key} AS entity_key, count(*) AS uses,
        min(transaction_date) AS first_use, max(transaction_date) AS last_use,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM fact_transactions t, LATERAL {select_version_as_of(dimension, f"t.{key}", "t.transaction_date")}
    WHERE deleted_flg = 'Y' GROUP BY 2"""
    for entity, key, dimension in (
        ("card", "card_num", CARDS),
        ("terminal", "terminal", TERMINALS),
    )
)

CASH_AFTER_PHONE_CHANGE = f"""
WITH changes AS (
    SELECT client_id, effective_from AS changed_at,
        lag(max(phone)) OVER (PARTITION BY client_id ORDER BY effective_from) AS old_phone,
        max(phone) AS new_phone
    FROM clients_hist WHERE deleted_flg = 'N' AND phone IS NOT NULL AND effective_from IS NOT NULL
    GROUP BY 1, 2 QUALIFY old_phone <> new_phone),
cash AS (
    FROM fact_transactions JOIN {CLIENT_CARDS} USING (card_num)
    WHERE oper_type = 'WITHDRAW' AND oper_result = 'SUCCESS')
SELECT changes.*, count(transaction_date) AS withdrawals,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM changes LEFT JOIN cash ON changes.client_id = cash.client_id
    AND transaction_date >= changed_at AND transaction_date < changed_at + INTERVAL 72 HOURS
GROUP BY 1, 2, 3, 4
"""

COMMON_POINTS = f"""
WITH terminals AS (
    SELECT terminal, count(DISTINCT card_num) AS cards,
        count(DISTINCT card_num) FILTER (
            date_diff('second', transaction_date, first_hop) BETWEEN 1 AND 7 * 86400) AS exposed
    FROM {DISTINCT_OPERATIONS}
    LEFT JOIN (SELECT card_num, min(event_dt - to_seconds(seconds_since)) AS first_hop
        FROM ({HOP_FINDINGS}) GROUP BY 1) USING (card_num)
    WHERE terminal IS NOT NULL GROUP BY terminal)
SELECT terminal, cards, exposed,
    (exposed - cards * usual) / nullif(sqrt(cards * usual * (1 - usual)), 0) AS excess
FROM (SELECT *, sum(exposed) OVER () / sum(cards) OVER () AS usual FROM terminals)
WHERE exposed > 0
"""
