"""DuckDB reference queries for the ``intake`` jobs."""

from nightledger.model import TRANSACTION_VALUE_COLUMNS
from nightledger.sources.parsing_sql import (
    CLEAN_SNAPSHOTS,
    DEDUPLICATED_NEW_LINES,
    VALID_LINES,
    VALIDATED_LINES,
    TERMINAL_SHEETS,
    TRANSACTION_LINES,
    file_date,
)

FILE_CATALOG = f"""
WITH files AS (
    SELECT file_name, count(*) FILTER (number > 1) AS data_rows,
        {file_date("transactions|terminals|passport_blacklist", "[A-Za-z0-9]+")} AS file_date
    FROM (SELECT file_name, line_no AS number FROM inbox_lines
        UNION ALL SELECT file_name, row_no FROM inbox_sheets)
    GROUP BY file_name),
named AS (
    SELECT *, if(file_date IS NULL, NULL, regexp_replace(file_name, '_[0-9].*', '')) AS kind
    FROM files)
SELECT file_name,
    CASE WHEN kind IS NOT NULL THEN 'recognised' WHEN contains(file_name, '/') THEN 'in_folder'
        ELSE 'unknown' END AS status,
    kind, file_date,
    if(kind IS NULL, NULL, count(DISTINCT kind) OVER (PARTITION BY file_date) = 3)
        AS night_complete,
    data_rows
FROM named
"""

PARSED_TRANSACTIONS = f"SELECT * FROM {VALID_LINES}"

REJECTED_LINES = f"""
SELECT file_name, line_no, reason, line FROM {VALIDATED_LINES} WHERE reason IS NOT NULL
"""

TERMINAL_SNAPSHOTS = f"SELECT * FROM {CLEAN_SNAPSHOTS}"

SNAPSHOT_DIFFERENCES = f"""
WITH snapshots AS {CLEAN_SNAPSHOTS},
pairs AS (
    SELECT file_date AS newer, lag(file_date) OVER (ORDER BY file_date) AS older
    FROM (SELECT DISTINCT file_date FROM {TERMINAL_SHEETS}) QUALIFY older IS NOT NULL),
o AS (SELECT * FROM pairs JOIN snapshots ON file_date = older),
n AS (SELECT * FROM pairs JOIN snapshots ON file_date = newer)
SELECT newer AS file_date, terminal_id,
    CASE WHEN o.copies IS NULL THEN 'added' WHEN n.copies IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    o.terminal_type AS old_type, n.terminal_type AS new_type,
    o.terminal_city AS old_city, n.terminal_city AS new_city,
    o.terminal_address AS old_address, n.terminal_address AS new_address
FROM o FULL JOIN n USING (newer, terminal_id)
WHERE change_type <> 'changed' OR old_type IS DISTINCT FROM new_type
    OR old_city IS DISTINCT FROM new_city OR old_address IS DISTINCT FROM new_address
"""

CONTROL_TOTALS = f"""
WITH good AS {VALID_LINES},
fates AS (
    SELECT file_date, amount,
        CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN transaction_id IN (SELECT transaction_id FROM fact_transactions) THEN 'known'
            WHEN transaction_id IN (SELECT transaction_id FROM good WHERE file_date < l.file_date)
                THEN 'known'
            ELSE 'inserted' END AS fate
    FROM {VALIDATED_LINES} l)
SELECT file_date, count(fate) AS data_lines, count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'known') AS known, count(*) FILTER (fate = 'inserted') AS inserted,
    coalesce(sum(amount) FILTER (fate = 'inserted'), 0)::DECIMAL(28, 2) AS inserted_amount
FROM (SELECT DISTINCT file_date FROM {TRANSACTION_LINES}) LEFT JOIN fates USING (file_date)
GROUP BY file_date
"""

LATE_ARRIVALS = f"""
SELECT file_date, (file_date - transaction_date::DATE)::INTEGER AS lag_days,
    count(*) AS transactions, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM {DEDUPLICATED_NEW_LINES} GROUP BY 1, 2
"""

_CONFLICTING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in TRANSACTION_VALUE_COLUMNS
)

RESENT_CONFLICTS = f"""
SELECT transaction_id, count(*) AS copies,
    count(DISTINCT ({", ".join(TRANSACTION_VALUE_COLUMNS)})) AS variants,
    concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing
FROM (SELECT * FROM fact_transactions UNION ALL BY NAME SELECT * FROM {VALID_LINES})
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING variants > 1
"""
