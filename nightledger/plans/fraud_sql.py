"""DuckDB reference queries for the ``fraud`` jobs. A table prefix selects another table state."""

from nightledger.plans.loads_sql import LOADED_BLACKLIST, LOADED_TRANSACTIONS
from nightledger.plans.point_in_time_sql import with_holder, with_terminal
from nightledger.plans.refreshes_sql import FILE_DATE, OPEN_END

_FINDING_COLUMNS = "event_dt, passport, fio, phone, event_type"


def all_combinations(transactions: str, prefix: str = "") -> str:
    return f"""
    WITH cards AS (SELECT card_num AS stored_card, trim(card_num, ' ') AS card_num, account
            FROM {prefix}cards_hist),
        accounts AS (SELECT account, valid_to, client AS client_id FROM {prefix}accounts_hist),
        clients AS (SELECT client_id, passport_num AS passport, passport_valid_to, phone,
                concat(last_name, ' ', first_name, ' ', patronymic) AS fio,
                effective_to = {OPEN_END} AS client_is_open
            FROM {prefix}clients_hist),
        terminals AS (SELECT terminal_id AS terminal, terminal_city AS city
            FROM {prefix}terminals_hist)
    SELECT * REPLACE (coalesce(fio, '  ') AS fio), transaction_date AS event_dt
    FROM {transactions} LEFT JOIN cards USING (card_num) LEFT JOIN accounts USING (account)
        LEFT JOIN clients USING (client_id) LEFT JOIN terminals USING (terminal)"""


def flagged_combinations(
    transactions: str, blacklist: str = "fact_blacklist", prefix: str = ""
) -> str:
    return f"""(
    SELECT *, CASE WHEN listed OR event_dt > passport_valid_to THEN '1'
        WHEN event_dt > valid_to THEN '2' END AS event_type
    FROM ({all_combinations(transactions, prefix)})
    LEFT JOIN (SELECT DISTINCT passport_num AS passport, true AS listed FROM {blacklist})
        USING (passport)
    WHERE event_type IS NOT NULL)"""


def document_report(transactions: str, report_date: str, prefix: str = "") -> str:
    flagged = flagged_combinations(transactions, f"{prefix}fact_blacklist", prefix)
    return f"SELECT {_FINDING_COLUMNS}, {report_date} AS report_dt FROM {flagged}"


def city_hop_report(transactions: str, report_date: str, prefix: str = "") -> str:
    return f"""
    SELECT event_dt, passport, fio, phone, '3' AS event_type, {report_date} AS report_dt
    FROM ({all_combinations(transactions, prefix)}) WHERE client_is_open
    WINDOW trail AS (PARTITION BY stored_card
        ORDER BY event_dt, transaction_id, city, oper_type, passport, fio, phone)
    QUALIFY city <> lag(city) OVER trail AND oper_type <> 'PAYMENT'
        AND lead(event_dt) OVER trail < event_dt + INTERVAL 24 HOURS"""


def full_report(transactions: str, report_date: str, prefix: str = "") -> str:
    rules = (document_report, city_hop_report)
    return " UNION ALL ".join(
        f"({rule(transactions, report_date, prefix)})" for rule in rules
    )


def evaluate_as_of(
    transactions: str, blacklist: str = "fact_blacklist", prefix: str = ""
) -> str:
    return f"""(
    SELECT *, CASE
        WHEN EXISTS (FROM {blacklist} b
                WHERE b.passport_num = held.passport_num AND entry_dt <= transaction_date::DATE)
            OR transaction_date >= passport_valid_to + INTERVAL 24 HOURS THEN '1'
        WHEN transaction_date >= valid_to + INTERVAL 24 HOURS THEN '2' END AS event_type
    FROM {with_holder(transactions, prefix)} held)"""


def document_findings(
    transactions: str, blacklist: str = "fact_blacklist", prefix: str = ""
) -> str:
    return f"""
    SELECT transaction_id, transaction_date AS event_dt, amount, card_num, terminal, client_id,
        passport_num AS passport, event_type
    FROM {evaluate_as_of(transactions, blacklist, prefix)} WHERE event_type IS NOT NULL"""


def hop_findings(transactions: str, terminals: str = "terminals_hist") -> str:
    return f"""
    SELECT transaction_id, transaction_date AS event_dt, amount, card_num, city,
        lag(city) OVER trail AS previous_city,
        date_diff('second', lag(transaction_date) OVER trail, transaction_date) AS seconds_since,
        '3' AS event_type
    FROM {with_terminal(transactions, terminals)}
    WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW trail AS (PARTITION BY card_num
        ORDER BY transaction_date, transaction_id, city, oper_type, amount)
    QUALIFY city <> previous_city AND seconds_since < 86400 AND oper_type <> 'PAYMENT'"""


DOCUMENT_REPORT = document_report("fact_transactions", FILE_DATE)

CITY_HOP_REPORT = city_hop_report("fact_transactions", FILE_DATE)

TWO_NIGHT_REPORT = f"""
WITH first_night AS (FROM fact_transactions WHERE transaction_date < TIMESTAMP '2024-02-29')
{full_report("first_night", "DATE '2024-02-28'")}
UNION ALL {full_report("fact_transactions", "DATE '2024-02-29'")}
"""

REPORT_INCREMENT = f"""
WITH loaded_transactions AS ({LOADED_TRANSACTIONS}), loaded_blacklist AS ({LOADED_BLACKLIST})
SELECT {_FINDING_COLUMNS}, sum(weight)::BIGINT AS added_rows FROM (
    SELECT {_FINDING_COLUMNS}, 1 AS weight
        FROM {flagged_combinations("loaded_transactions", "loaded_blacklist")}
    UNION ALL SELECT {_FINDING_COLUMNS}, -1 FROM {flagged_combinations("fact_transactions")})
GROUP BY {_FINDING_COLUMNS} HAVING added_rows > 0
"""

DOCUMENT_FINDINGS = document_findings("fact_transactions")

HOP_FINDINGS = hop_findings("fact_transactions")
