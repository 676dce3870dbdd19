"""DuckDB SQL equivalents of the jobs in ``repairs``."""

from nightledger.model import BANK_DIMENSIONS, CLIENTS, TRANSACTION_COLUMNS, Dimension
from nightledger.plans.fraud_sql import full_report
from nightledger.plans.loads_sql import LOADED_TRANSACTIONS, transactions_after_load
from nightledger.plans.refreshes_sql import (
    FILE_DATE,
    NEXT_FILE_DATE,
    NEXT_RUN_TIME,
    RUN_TIME,
    select_watermark,
    stage_next_source,
    cast_end_to_string,
    build_refresh_query,
    stage_source,
)
from nightledger.plans.syncs_sql import compact_history, sync_with_table
from nightledger.sources.parsing_sql import build_cte_query


def _build_repair_query(dimension: Dimension) -> str:
    key = dimension.key
    inherited_attributes = ", ".join(
        f"if(deleted_flg = 'Y', lag({name}, 1, {name}) OVER line, {name}) AS {name}"
        for name in dimension.attributes
    )
    ctes = {
        "one_night": build_refresh_query(
            dimension,
            dimension.history,
            stage_source(dimension, select_watermark(dimension)),
        ),
        "two_nights": build_refresh_query(
            dimension, "one_night", stage_next_source(dimension), NEXT_RUN_TIME
        ),
        "real_rows": f"""FROM two_nights WHERE (deleted_flg = 'Y' AND (
            effective_from = {RUN_TIME} AND {key} IN (SELECT {key} FROM {dimension.source})
            OR effective_from = {NEXT_RUN_TIME}
                AND {key} IN (SELECT {key} FROM {dimension.next_source}))) IS NOT TRUE""",
        "clean": f"""SELECT * REPLACE ({inherited_attributes}) FROM ({compact_history(dimension, "real_rows")})
            WINDOW line AS (PARTITION BY {key} ORDER BY effective_from)""",
    }
    sync_query = sync_with_table(
        dimension, "clean", dimension.next_source, NEXT_RUN_TIME
    )
    return build_cte_query(
        ctes, f"SELECT '{dimension.history}' AS history, * FROM ({sync_query})"
    )


REPAIRED_HISTORIES = cast_end_to_string(f"""
SELECT history, card_num, account, valid_to, client, {", ".join(CLIENTS.history_columns)}
FROM ({" UNION ALL BY NAME ".join(f"({_build_repair_query(dimension)})" for dimension in BANK_DIMENSIONS)})
""")

WITHDRAWAL_CHANGES = f"""
SELECT {", ".join(TRANSACTION_COLUMNS)},
    count(*) FILTER (earlier) AS rows_before, count(*) FILTER (NOT earlier) AS rows_after
FROM (SELECT *, true AS earlier FROM ({LOADED_TRANSACTIONS})
    UNION ALL SELECT *, false
    FROM ({transactions_after_load("fact_transactions", f"file_date <> {NEXT_FILE_DATE}")}))
GROUP BY ALL HAVING rows_before <> rows_after
"""

ERASED_REPORT = f"""
WITH identities AS (
    SELECT passport_num AS passport, concat(last_name, ' ', first_name, ' ', patronymic) AS fio,
        phone, client_id IN (SELECT client_id FROM bank_clients) AS remains
    FROM clients_hist),
erasable AS (
    SELECT passport, fio, phone FROM identities WHERE NOT remains
    EXCEPT SELECT passport, fio, phone FROM identities WHERE remains)
SELECT r.* REPLACE (if(e.fio IS NULL, r.passport, NULL) AS passport,
    if(e.fio IS NULL, r.fio, '  ') AS fio, if(e.fio IS NULL, r.phone, NULL) AS phone)
FROM ({full_report("fact_transactions", FILE_DATE)}) r
LEFT JOIN erasable e ON r.fio = e.fio
    AND r.passport IS NOT DISTINCT FROM e.passport AND r.phone IS NOT DISTINCT FROM e.phone
"""
