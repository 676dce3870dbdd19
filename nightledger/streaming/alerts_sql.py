"""DuckDB reference queries for the ``alerts`` jobs' results after all input is processed."""

from nightledger.plans.desk_sql import CLIENT_CARDS
from nightledger.plans.fraud_sql import HOP_FINDINGS
from nightledger.sources.parsing_sql import BLACKLIST_SHEETS

DOCUMENT_ALERTS = """
SELECT transaction_id, transaction_date AS event_dt, t.card_num, passport_num AS passport, phone,
    CASE WHEN listed OR event_dt > passport_valid_to THEN '1' WHEN event_dt > valid_to THEN '2' END
        AS event_type
FROM fact_transactions t JOIN bank_cards c ON t.card_num = trim(c.card_num, ' ')
JOIN bank_accounts USING (account) LEFT JOIN bank_clients ON client = client_id
LEFT JOIN (SELECT DISTINCT passport_num, true AS listed FROM fact_blacklist) USING (passport_num)
WHERE event_type IS NOT NULL
"""

HOP_ALERTS = f"SELECT transaction_id, event_dt, card_num, city, previous_city FROM ({HOP_FINDINGS})"

NEWLY_BLACKLISTED_CLIENTS = f"""
WITH named AS (
    SELECT cells[2] AS passport_num, min(file_date) AS first_file_date
    FROM {BLACKLIST_SHEETS} WHERE row_no > 1 AND cells[2] <> '' GROUP BY 1)
SELECT client_id, passport_num, first_file_date, count(t.card_num) AS transactions,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount, max(transaction_date) AS last_used
FROM bank_clients
JOIN (FROM named ANTI JOIN fact_blacklist USING (passport_num)) USING (passport_num)
LEFT JOIN {CLIENT_CARDS} c USING (client_id)
LEFT JOIN fact_transactions t ON t.card_num = c.card_num
GROUP BY 1, 2, 3
"""
