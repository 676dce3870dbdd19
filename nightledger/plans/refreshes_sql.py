"""DuckDB reference queries for the jobs in ``refreshes``."""

from nightledger.model import (
    ACCOUNTS,
    BANK_DIMENSIONS,
    CARDS,
    CLIENTS,
    TERMINALS,
    Dimension,
)
from nightledger.sources.parsing_sql import (
    MAX_BACKLOG_NIGHTS,
    STAGED_TERMINALS,
    TERMINAL_SHEETS,
    build_cte_query,
    nth_date,
)

OPEN_END = "TIMESTAMP '9999-12-31'"
FILE_DATE = "DATE '2024-03-01'"
RUN_TIME = "TIMESTAMP '2024-03-02 00:47:00'"
NEXT_FILE_DATE = "DATE '2024-03-02'"
NEXT_RUN_TIME = "TIMESTAMP '2024-03-03 00:47:00'"

# For these columns, nightly change detection catches value-to-null but not null-to-value changes.
# For all other attributes it is the reverse.
NULL_SENSITIVE_COLUMNS = ("valid_to", "account", "last_name", "terminal_type")


def cast_end_to_string(history: str) -> str:
    return f"SELECT * REPLACE (effective_to::VARCHAR AS effective_to) FROM ({history})"


def select_watermark(dimension: Dimension) -> str:
    return f"""(SELECT coalesce(max(max_update_dt), TIMESTAMP '1800-01-01') FROM load_marks
        WHERE (schema_name, table_name) = ('BANK', '{dimension.source_table}'))"""


def stage_source(
    dimension: Dimension, watermark: str, source: str | None = None
) -> str:
    return f"""SELECT *, create_dt AS created_at, coalesce(update_dt, create_dt) AS changed_at
    FROM {source or dimension.source} WHERE changed_at > {watermark}"""


def stage_next_source(dimension: Dimension) -> str:
    watermark = f"greatest({select_watermark(dimension)}, (SELECT max(update_dt) FROM {dimension.source}))"
    return stage_source(dimension, watermark, dimension.next_source)


def stage_snapshot(file_date: str) -> str:
    return f"""SELECT *, file_date::TIMESTAMP AS created_at, file_date::TIMESTAMP AS changed_at
    FROM {STAGED_TERMINALS} WHERE file_date = {file_date}"""


def refresh_actions(
    dimension: Dimension, history: str, staging_query: str, run_time: str = RUN_TIME
) -> str:
    key = dimension.key
    staged_cols, history_cols = (
        ", ".join(f"{alias}.{name}" for name in dimension.columns) for alias in "sh"
    )
    has_changed = " OR ".join(
        f"(h.{name} IS DISTINCT FROM s.{name}"
        f" AND {'h' if name in NULL_SENSITIVE_COLUMNS else 's'}.{name} IS NOT NULL)"
        for name in dimension.attributes
    )
    return f"""
    WITH s AS ({staging_query}), h AS (FROM {history})
    SELECT * EXCLUDE (changed_at) REPLACE (
        CASE action WHEN 'closed_by_change' THEN changed_at - INTERVAL 1 SECOND
            WHEN 'closed_by_deletion' THEN {run_time} - INTERVAL 1 SECOND
            ELSE effective_to END AS effective_to)
    FROM (SELECT h.*, changed_at,
            CASE WHEN deleted_flg <> 'N' OR effective_to <> {OPEN_END} THEN 'kept'
                WHEN s.{key} IS NOT NULL AND ({has_changed}) THEN 'closed_by_change'
                WHEN h.{key} NOT IN (SELECT {key} FROM s) THEN 'closed_by_deletion'
                ELSE 'kept' END AS action
        FROM h LEFT JOIN s ON h.{key} = s.{key})
    UNION ALL SELECT {staged_cols}, changed_at, {OPEN_END}, 'N', 'new_version'
        FROM h JOIN s USING ({key}) WHERE deleted_flg = 'N' AND ({has_changed})
    UNION ALL SELECT {staged_cols}, created_at, {OPEN_END}, 'N', 'first_version'
        FROM s ANTI JOIN (FROM h WHERE deleted_flg = 'N') USING ({key})
    UNION ALL SELECT {history_cols}, {run_time}, {OPEN_END}, 'Y', 'deletion_marker'
        FROM h ANTI JOIN s USING ({key})"""


def build_refresh_query(
    dimension: Dimension, history: str, staging_query: str, run_time: str = RUN_TIME
) -> str:
    actions = refresh_actions(dimension, history, staging_query, run_time)
    return f"SELECT * EXCLUDE (action) FROM ({actions})"


def _build_source_refresh_query(dimension: Dimension) -> str:
    staging_query = stage_source(dimension, select_watermark(dimension))
    return cast_end_to_string(
        build_refresh_query(dimension, dimension.history, staging_query)
    )


def _build_replay_query() -> str:
    ctes = {"after_0": "FROM terminals_hist"}
    for index in range(MAX_BACKLOG_NIGHTS):
        file_date = nth_date(TERMINAL_SHEETS, index)
        previous_cte = f"after_{index}"
        run_time = f"({file_date} + INTERVAL '1 day 47 minutes')"
        refresh_query = build_refresh_query(
            TERMINALS, previous_cte, stage_snapshot(file_date), run_time
        )
        ctes[f"after_{index + 1}"] = f"""
            FROM ({refresh_query}) WHERE {file_date} IS NOT NULL
            UNION ALL FROM {previous_cte} WHERE {file_date} IS NULL"""
    return build_cte_query(ctes, cast_end_to_string(f"FROM after_{MAX_BACKLOG_NIGHTS}"))


REFRESHED_ACCOUNTS = _build_source_refresh_query(ACCOUNTS)

REFRESHED_CARDS = _build_source_refresh_query(CARDS)

REFRESHED_CLIENTS = _build_source_refresh_query(CLIENTS)

REFRESHED_TERMINALS = cast_end_to_string(
    build_refresh_query(TERMINALS, "terminals_hist", stage_snapshot(FILE_DATE))
)

REPLAYED_TERMINALS = _build_replay_query()

_STAGING_QUERIES = {
    dimension: stage_source(dimension, select_watermark(dimension))
    for dimension in BANK_DIMENSIONS
}
_STAGING_QUERIES[TERMINALS] = stage_snapshot(FILE_DATE)

REFRESH_ACTIONS = " UNION ALL ".join(
    f"""
    SELECT '{dimension.history}' AS history, {dimension.key}::VARCHAR AS entity_key, action,
        count(*) AS history_rows
    FROM ({refresh_actions(dimension, dimension.history, staging_query)})
    WHERE action <> 'kept' GROUP BY 2, 3"""
    for dimension, staging_query in _STAGING_QUERIES.items()
)

SOURCE_DELTAS = " UNION ALL ".join(
    f"""
    SELECT '{dimension.source_table}' AS source_table, {dimension.key}::VARCHAR AS source_key,
        changed_at,
        changed_at > coalesce(max(update_dt) OVER (), {select_watermark(dimension)}) AS read_again
    FROM ({stage_source(dimension, select_watermark(dimension))})"""
    for dimension in BANK_DIMENSIONS
)

_WATERMARK_CANDIDATES = " UNION ALL ".join(
    f"""SELECT 'BANK', '{dimension.source_table}', max(update_dt) FROM {dimension.source}
    WHERE update_dt > {select_watermark(dimension)}"""
    for dimension in BANK_DIMENSIONS
)

ADVANCED_WATERMARKS = f"""
WITH candidates (schema_name, table_name, candidate) AS (
    {_WATERMARK_CANDIDATES} UNION ALL SELECT 'XLSX', 'TERMINALS', {FILE_DATE})
SELECT schema_name, table_name,
    coalesce(candidate, max_update_dt, TIMESTAMP '1800-01-01') AS max_update_dt
FROM load_marks FULL JOIN candidates USING (schema_name, table_name)
"""
