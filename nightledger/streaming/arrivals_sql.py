"""DuckDB reference queries for the ``arrivals`` jobs' results after all input is processed."""

from nightledger.model import TRANSACTION_COLUMNS
from nightledger.sources.parsing_sql import (
    CLEAN_SNAPSHOTS,
    DEDUPLICATED_NEW_LINES,
    TERMINAL_SHEETS,
)

INSERTED_TRANSACTIONS = (
    f"SELECT {', '.join(TRANSACTION_COLUMNS)}, file_date FROM {DEDUPLICATED_NEW_LINES}"
)

TERMINAL_HISTORY = f"""
WITH snapshots AS (
    SELECT file_date, terminal_id, [terminal_type, terminal_city, terminal_address] AS state
    FROM {CLEAN_SNAPSHOTS}),
every_night AS (
    SELECT terminal_id, file_date
    FROM (SELECT terminal_id, min(file_date) AS first_seen FROM snapshots GROUP BY 1)
    JOIN (SELECT DISTINCT file_date FROM {TERMINAL_SHEETS}) ON file_date >= first_seen),
runs AS (
    SELECT *, lag(state) OVER (PARTITION BY terminal_id ORDER BY file_date) AS previous,
        coalesce(state, previous) AS shown
    FROM every_night LEFT JOIN snapshots USING (terminal_id, file_date)
    QUALIFY state IS DISTINCT FROM previous)
SELECT terminal_id,
    shown[1] AS terminal_type, shown[2] AS terminal_city, shown[3] AS terminal_address,
    file_date::TIMESTAMP AS effective_from,
    coalesce(lead(file_date) OVER (PARTITION BY terminal_id ORDER BY file_date) - INTERVAL 1 SECOND,
        TIMESTAMP '9999-12-31')::VARCHAR AS effective_to,
    if(state IS NULL, 'Y', 'N') AS deleted_flg
FROM runs
"""
