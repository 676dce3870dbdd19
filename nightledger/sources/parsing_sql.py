"""DuckDB SQL subqueries that parse the inbox, used to compute expected results in tests."""


def _strict_cast(expr: str, sql_type: str, pattern: str) -> str:
    """Build a date or timestamp cast that is null unless the string round-trips exactly."""
    cast_expr = f"try_cast({expr} AS {sql_type})"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        AND CAST({cast_expr} AS VARCHAR) = {expr} THEN {cast_expr} END"""


def strict_date(expr: str) -> str:
    return _strict_cast(expr, "DATE", r"\d{4}-\d\d-\d\d")


def strict_timestamp(expr: str) -> str:
    return _strict_cast(expr, "TIMESTAMP", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")


def file_date(kind: str, extension: str) -> str:
    pattern = rf"(?:{kind})_(\d\d)(\d\d)(\d{{4}})\.{extension}"
    iso_date = rf"regexp_replace(file_name, '{pattern}', '\3-\2-\1')"
    return f"CASE WHEN regexp_full_match(file_name, '{pattern}') THEN {strict_date(iso_date)} END"


def _with_file_date(table: str, kind: str, extension: str) -> str:
    return f"""(
    SELECT *, {file_date(kind, extension)} AS file_date FROM {table} WHERE file_date IS NOT NULL)"""


TRANSACTION_LINES = _with_file_date("inbox_lines", "transactions", "txt")
TERMINAL_SHEETS = _with_file_date("inbox_sheets", "terminals", "xlsx")
BLACKLIST_SHEETS = _with_file_date("inbox_sheets", "passport_blacklist", "xlsx")

VALIDATED_LINES = f"""(
    SELECT file_name, line_no, file_date, line,
        nullif(f[1], '') AS transaction_id,
        {strict_timestamp("f[2]")} AS transaction_date,
        try_cast(replace(f[3], ',', '.') AS DECIMAL(18, 2)) AS amount,
        nullif(f[4], '') AS card_num, nullif(f[5], '') AS oper_type,
        nullif(f[6], '') AS oper_result, nullif(f[7], '') AS terminal,
        CASE WHEN len(f) <> 7 THEN 'field_count'
            WHEN f[2] <> '' AND transaction_date IS NULL THEN 'date'
            WHEN f[3] <> '' AND NOT regexp_full_match(f[3], '-?[0-9]{{1,16}}([,.][0-9]{{1,2}})?')
                THEN 'amount'
        END AS reason
    FROM (SELECT *, string_split(line, ';') AS f FROM {TRANSACTION_LINES})
    WHERE line_no > 1 AND line <> '')"""

VALID_LINES = (
    f"(SELECT * EXCLUDE (line, reason) FROM {VALIDATED_LINES} WHERE reason IS NULL)"
)

DEDUPLICATED_NEW_LINES = f"""(
    SELECT * FROM {VALID_LINES} ANTI JOIN fact_transactions USING (transaction_id)
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_date, line_no) = 1)"""

VALID_BLACKLIST_ENTRIES = f"""(
    SELECT file_date, nullif(cells[2], '') AS passport_num, {strict_date("cells[1]")} AS entry_dt
    FROM {BLACKLIST_SHEETS}
    WHERE row_no > 1 AND (coalesce(cells[1], '') = '' OR entry_dt IS NOT NULL))"""


def _extract_terminal_rows(null_values: str) -> str:
    columns = ", ".join(
        f"CASE WHEN cells[{i}] NOT IN ({null_values}) THEN cells[{i}] END AS terminal_{name}"
        for i, name in enumerate(("id", "type", "city", "address"), start=1)
    )
    return (
        f"(SELECT file_date, row_no, {columns} FROM {TERMINAL_SHEETS} WHERE row_no > 1)"
    )


_RAW_TERMINAL_ROWS = _extract_terminal_rows("''")
_CLEANED_TERMINAL_ROWS = _extract_terminal_rows("'', 'nan', 'NaT', 'None'")

STAGED_TERMINALS = f"""(
    SELECT * EXCLUDE (row_no) FROM {_RAW_TERMINAL_ROWS}
    QUALIFY terminal_id IS NULL
        OR row_no = max(row_no) OVER (PARTITION BY file_date, terminal_id))"""

CLEAN_SNAPSHOTS = f"""(
    SELECT * EXCLUDE (row_no), count(*) OVER same_id AS copies,
        count(DISTINCT (terminal_type, terminal_city, terminal_address)) OVER same_id > 1
            AS conflicting
    FROM {_CLEANED_TERMINAL_ROWS} WHERE terminal_id IS NOT NULL
    WINDOW same_id AS (PARTITION BY file_date, terminal_id)
    QUALIFY row_no = max(row_no) OVER same_id)"""

# Queries for incremental nightly results are unrolled for a backlog of up to this many nights.
MAX_BACKLOG_NIGHTS = 6


def nth_date(relation: str, index: int) -> str:
    """Build a subquery for the nth earliest file date (zero-based), or null if out of range."""
    return f"""(SELECT if(count(DISTINCT file_date) > {MAX_BACKLOG_NIGHTS},
        error('the backlog is longer than this SQL spells out'),
        list_sort(list(DISTINCT file_date))[{index + 1}]) FROM {relation})"""


def build_cte_query(ctes: dict[str, str], final_query: str) -> str:
    """Build a query with materialized CTEs, so that each is computed once."""
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\n{final_query}"
