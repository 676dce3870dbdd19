"""DuckDB SQL reference queries for the ``audits`` jobs."""

from nightledger.model import BANK_DIMENSIONS, DIMENSIONS
from nightledger.plans.fraud_sql import all_combinations
from nightledger.plans.refreshes_sql import (
    NULL_SENSITIVE_COLUMNS,
    OPEN_END,
    select_watermark,
)
from nightledger.plans.syncs_sql import select_current_versions

_NON_DELETED_VERSIONS = "(FROM {} WHERE deleted_flg = 'N')"

SOURCE_CHANGES = " UNION ALL ".join(
    f"""
    SELECT '{dimension.source_table}' AS source_table, {dimension.key}::VARCHAR AS source_key,
        '{name}' AS column_name,
        CASE WHEN s.{name} IS NULL THEN 'to_null' WHEN live.{name} IS NULL THEN 'from_null'
            ELSE 'changed' END AS transition,
        transition <> '{"from_null" if name in NULL_SENSITIVE_COLUMNS else "to_null"}' AS detected
    FROM {dimension.source} s
    JOIN ({select_current_versions(dimension, _NON_DELETED_VERSIONS.format(dimension.history))}) live USING ({dimension.key})
    WHERE s.{name} IS DISTINCT FROM live.{name}"""
    for dimension in BANK_DIMENSIONS
    for name in dimension.attributes
)

KEY_VERDICTS = " UNION ALL ".join(f"""
    SELECT '{dimension.source_table}' AS source_table, {dimension.key}::VARCHAR AS source_key,
        CASE WHEN in_source AND live IS NULL THEN 'never_loaded'
            WHEN in_source AND NOT live THEN 'not_reopened'
            WHEN live AND in_source IS NULL THEN 'deleted'
            WHEN live AND staged IS NOT TRUE THEN 'false_delete' END AS verdict
    FROM (SELECT {dimension.key}, true AS in_source,
            coalesce(update_dt, create_dt) > {select_watermark(dimension)} AS staged FROM {dimension.source})
    FULL JOIN (SELECT {dimension.key},
            bool_or(deleted_flg = 'N' AND effective_to = {OPEN_END}) AS live
        FROM {dimension.history} GROUP BY 1) USING ({dimension.key})
    WHERE verdict IS NOT NULL""" for dimension in BANK_DIMENSIONS)

HISTORY_FAULTS = " UNION ALL ".join(
    f"""
    SELECT '{dimension.history}' AS history, {dimension.key}::VARCHAR AS entity_key,
        count(*) FILTER (effective_to = {OPEN_END}) AS open_rows,
        count(*) - count(DISTINCT ({", ".join(dimension.history_columns)})) AS repeated_rows,
        count(*) FILTER (NOT is_valid) AS invalid_rows,
        count(*) FILTER (is_valid AND effective_from <= reach) AS overlapping_rows,
        count(*) FILTER (is_valid AND effective_from > reach + INTERVAL 1 SECOND) AS gaps
    FROM (SELECT *, (effective_from <= effective_to) IS TRUE AS is_valid,
            max(effective_to) OVER (PARTITION BY {dimension.key}, is_valid
                ORDER BY effective_from, effective_to
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
        FROM {dimension.history} WHERE {dimension.key} IS NOT NULL)
    GROUP BY {dimension.key}
    HAVING open_rows <> 1 OR greatest(repeated_rows, invalid_rows, overlapping_rows, gaps) > 0"""
    for dimension in DIMENSIONS
)

ORPHANS = """
SELECT link, missing_key, count(*) AS referring_rows FROM (
    SELECT 'transaction_card' AS link, t.card_num AS missing_key
        FROM fact_transactions t ANTI JOIN cards_hist c ON t.card_num = trim(c.card_num, ' ')
    UNION ALL SELECT 'transaction_terminal', terminal
        FROM fact_transactions ANTI JOIN terminals_hist ON terminal = terminal_id
    UNION ALL SELECT 'card_account', account FROM cards_hist ANTI JOIN accounts_hist USING (account)
    UNION ALL SELECT 'account_client', client::VARCHAR
        FROM accounts_hist ANTI JOIN clients_hist ON client = client_id)
WHERE missing_key IS NOT NULL GROUP BY 1, 2
"""

JOIN_FANOUT = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS number FROM fact_transactions)
SELECT combinations, count(*) AS transactions, sum(combinations)::BIGINT AS joined_rows
FROM (SELECT count(*) AS combinations FROM ({all_combinations("numbered")}) GROUP BY number)
GROUP BY combinations
"""

FACT_QUALITY = """
SELECT transaction_date::DATE AS txn_day, count(*) AS transactions,
    count(*) - count(transaction_id) AS without_id,
    count(*) - count(nullif(trim(card_num, ' '), '')) AS without_card,
    count(*) FILTER (card_num LIKE ' %' OR card_num LIKE '% ') AS padded_card,
    count(*) - count(terminal) AS without_terminal,
    count(*) - count(amount) AS without_amount,
    count(*) - count(*) FILTER (oper_type IN ('PAYMENT', 'WITHDRAW', 'DEPOSIT')) AS unusual_type,
    count(*) - count(*) FILTER (oper_result IN ('SUCCESS', 'REJECT')) AS unusual_result
FROM fact_transactions GROUP BY 1
"""

_NORMALIZED_PASSPORT = (
    r"upper(array_to_string(regexp_extract_all(passport_num, '[\pL\pN]'), ''))"
)

NEAR_MISSES = f"""
SELECT client_id, c.passport_num, min(b.passport_num) AS listed_as, min(entry_dt) AS listed_on
FROM (SELECT *, {_NORMALIZED_PASSPORT} AS essence
    FROM bank_clients ANTI JOIN fact_blacklist USING (passport_num)) c
JOIN (SELECT *, {_NORMALIZED_PASSPORT} AS essence FROM fact_blacklist) b USING (essence)
WHERE essence <> '' GROUP BY 1, 2
"""
