"""DuckDB SQL equivalents of the jobs in ``syncs``."""

from nightledger.model import ACCOUNTS, CARDS, CLIENTS, TERMINALS, Dimension
from nightledger.plans.refreshes_sql import OPEN_END, RUN_TIME, cast_end_to_string
from nightledger.sources.parsing_sql import (
    CLEAN_SNAPSHOTS,
    MAX_BACKLOG_NIGHTS,
    TERMINAL_SHEETS,
    build_cte_query,
    nth_date,
)


def order_by_precedence(dimension: Dimension) -> str:
    columns = ("effective_from", *dimension.history_columns)
    return "ORDER BY " + ", ".join(f"h.{name} DESC NULLS LAST" for name in columns)


def select_current_versions(dimension: Dimension, history: str) -> str:
    return f"""FROM {history} h WHERE effective_to = {OPEN_END} AND {dimension.key} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {dimension.key} {order_by_precedence(dimension)}) = 1"""


def _build_sync_query(
    dimension: Dimension,
    history: str,
    source_query: str,
    effective_from: str,
    deleted_at: str,
) -> str:
    key = dimension.key
    source_cols, history_cols = (
        ", ".join(f"{alias}.{name}" for name in dimension.columns) for alias in "sh"
    )
    is_change = " OR ".join(
        f"s.{name} IS DISTINCT FROM h.{name}" for name in dimension.attributes
    )
    return f"""
    WITH s AS ({source_query}), head AS ({select_current_versions(dimension, history)}),
    added AS (FROM (
        SELECT {source_cols}, {effective_from} AS effective_from, {OPEN_END} AS effective_to, 'N' AS deleted_flg
        FROM s LEFT JOIN head h ON s.{key} = h.{key}
        WHERE h.{key} IS NULL OR h.deleted_flg = 'Y' OR {is_change}
        UNION ALL SELECT {history_cols}, {deleted_at}, {OPEN_END}, 'Y'
        FROM head h ANTI JOIN s USING ({key}) WHERE h.deleted_flg = 'N')
        WHERE effective_from IS NOT NULL)
    SELECT h.* REPLACE (if(h.effective_to = {OPEN_END} AND added.{key} IS NOT NULL,
        added.effective_from - INTERVAL 1 SECOND, h.effective_to) AS effective_to)
    FROM {history} h LEFT JOIN added ON h.{key} = added.{key}
    UNION ALL FROM added"""


def sync_with_table(
    dimension: Dimension, history: str, source: str, run_time: str
) -> str:
    source_time = (
        f"if(h.{dimension.key} IS NULL, create_dt, coalesce(update_dt, create_dt))"
    )
    effective_from = f"if({source_time} IS NULL OR {source_time} <= h.effective_from, {run_time}, {source_time})"
    return _build_sync_query(
        dimension, history, f"FROM {source}", effective_from, run_time
    )


def sync_with_source(dimension: Dimension) -> str:
    return sync_with_table(dimension, dimension.history, dimension.source, RUN_TIME)


def compact_history(dimension: Dimension, history: str) -> str:
    is_unchanged = " AND ".join(
        f"{name} IS NOT DISTINCT FROM lag({name}) OVER in_order"
        for name in (*dimension.attributes, "deleted_flg")
    )
    window_spec = f"(PARTITION BY {dimension.key} ORDER BY effective_from)"
    return f"""
    WITH one_per_start AS (
        FROM (SELECT * REPLACE (coalesce(effective_from, TIMESTAMP '1800-01-01') AS effective_from)
            FROM {history}) h
        QUALIFY row_number() OVER (
            PARTITION BY {dimension.key}, effective_from {order_by_precedence(dimension)}) = 1),
    changes AS (
        FROM one_per_start WINDOW in_order AS {window_spec}
        QUALIFY NOT ({is_unchanged})
            AND NOT (deleted_flg = 'Y' AND lag(deleted_flg, 1, 'N') OVER in_order = 'Y'))
    SELECT * REPLACE (coalesce(lead(effective_from) OVER {window_spec} - INTERVAL 1 SECOND, {OPEN_END})
        AS effective_to)
    FROM changes"""


def sync_with_snapshot(history: str, file_date: str) -> str:
    """Build the query that merges one snapshot into the history; a no-op if the date is null."""
    snapshot_query = f"FROM {CLEAN_SNAPSHOTS} WHERE file_date = {file_date}"
    snapshot_time = f"{file_date}::TIMESTAMP"
    return _build_sync_query(
        TERMINALS, history, snapshot_query, snapshot_time, snapshot_time
    )


SYNCED_ACCOUNTS = cast_end_to_string(sync_with_source(ACCOUNTS))

SYNCED_CARDS = cast_end_to_string(sync_with_source(CARDS))

SYNCED_CLIENTS = cast_end_to_string(sync_with_source(CLIENTS))

SYNCED_TERMINALS = build_cte_query(
    {"after_0": "FROM terminals_hist"}
    | {
        f"after_{index + 1}": sync_with_snapshot(
            f"after_{index}", nth_date(TERMINAL_SHEETS, index)
        )
        for index in range(MAX_BACKLOG_NIGHTS)
    },
    cast_end_to_string(f"FROM after_{MAX_BACKLOG_NIGHTS}"),
)

COMPACTED_CLIENTS = cast_end_to_string(compact_history(CLIENTS, CLIENTS.history))
