"""DuckDB reference queries for the ``loads`` jobs."""

from nightledger.model import TRANSACTION_COLUMNS, TRANSACTION_VALUE_COLUMNS
from nightledger.sources.parsing_sql import VALID_LINES, VALID_BLACKLIST_ENTRIES

_COLUMNS = ", ".join(TRANSACTION_COLUMNS)


def _select_new_rows(
    existing: str, incoming: str, key: str, columns: str, file_filter: str
) -> str:
    return f"""
    SELECT {columns} FROM {incoming} ANTI JOIN {existing} USING ({key}) WHERE {file_filter}
    QUALIFY {key} IS NULL OR file_date = min(file_date) OVER (PARTITION BY {key})"""


def blacklist_after_load(existing: str, file_filter: str = "true") -> str:
    new_rows = _select_new_rows(
        existing,
        VALID_BLACKLIST_ENTRIES,
        "passport_num",
        "passport_num, entry_dt",
        file_filter,
    )
    return f"SELECT * FROM {existing} UNION ALL ({new_rows})"


def transactions_after_load(existing: str, file_filter: str = "true") -> str:
    new_rows = _select_new_rows(
        existing, VALID_LINES, "transaction_id", _COLUMNS, file_filter
    )
    return f"SELECT * FROM {existing} UNION ALL ({new_rows})"


LOADED_BLACKLIST = blacklist_after_load("fact_blacklist")

LOADED_TRANSACTIONS = transactions_after_load("fact_transactions")

CORRECTED_TRANSACTIONS = f"""
WITH stored AS (
    SELECT * FROM fact_transactions WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in TRANSACTION_VALUE_COLUMNS)}) = 1),
delivered AS (
    SELECT {_COLUMNS} FROM {VALID_LINES} WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY file_date DESC, line_no DESC) = 1)
SELECT *, 'inserted' AS outcome FROM delivered ANTI JOIN stored USING (transaction_id)
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN delivered USING (transaction_id)
UNION ALL SELECT *, 'kept' FROM (FROM delivered INTERSECT FROM stored)
UNION ALL SELECT *, 'updated' FROM (FROM delivered EXCEPT FROM stored)
    SEMI JOIN stored USING (transaction_id)
"""

DAILY_TOTALS = f"""
SELECT transaction_date::DATE AS txn_day, oper_type, count(*) AS transactions,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount, count(*) FILTER (from_file) AS added
FROM (SELECT *, false AS from_file FROM fact_transactions
    UNION ALL SELECT *, true
    FROM ({_select_new_rows("fact_transactions", VALID_LINES, "transaction_id", _COLUMNS, "true")}))
WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""
