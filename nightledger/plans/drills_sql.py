"""DuckDB SQL equivalents of the ``drills`` jobs."""

from nightledger.plans.nightly_sql import tables_after_night
from nightledger.plans.refreshes_sql import ADVANCED_WATERMARKS, OPEN_END
from nightledger.sources.parsing_sql import (
    BLACKLIST_SHEETS,
    TERMINAL_SHEETS,
    TRANSACTION_LINES,
    build_cte_query,
)

_TABLES = tables_after_night() | {"new_load_marks": ADVANCED_WATERMARKS}
_HISTORY_COUNTS = f""", count(*) FILTER (effective_to = {OPEN_END}) AS open_rows,
    count(*) FILTER (deleted_flg = 'Y') AS marker_rows"""

COUNTS_AFTER_NIGHT = build_cte_query(
    _TABLES,
    " UNION ALL BY NAME ".join(
        f"""SELECT '{table.removeprefix("new_")}' AS table_name, count(*) AS row_count
        {_HISTORY_COUNTS if table.endswith("_hist") else ""} FROM {table}"""
        for table in _TABLES
    ),
)

LANDING_LEDGER = f"""
SELECT file_name, file_date,
    if(file_date <= DATE '2024-03-03' AND file_date <> DATE '2024-03-02', 1, 2) AS run_no,
    count(*) FILTER (number > 1) AS landed_rows
FROM (SELECT file_name, file_date, line_no AS number FROM {TRANSACTION_LINES}
    UNION ALL SELECT file_name, file_date, row_no FROM {TERMINAL_SHEETS}
    UNION ALL SELECT file_name, file_date, row_no FROM {BLACKLIST_SHEETS})
GROUP BY file_name, file_date QUALIFY count(*) OVER (PARTITION BY file_date) = 3
"""
