"""The nightly SCD Type 2 merge, as a single join of the history with the staged rows.

These rules reproduce the legacy warehouse's history tables row for row, including their known
bugs; see ``operators.sync`` for the corrected rules.

- A staged row is compared with every version of its key, including closed ones. Each version that
  differs inserts a new open version and, if it is open, is closed.
- A staged key with no existing version gets an initial version.
- Every key that is not staged is treated as deleted: each of its rows inserts an open tombstone,
  and its open versions are closed. Tombstones are never closed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, struct

from nightledger.functions.times import OPEN_END, moment
from nightledger.functions.versions import (
    TOMBSTONE_FLAG,
    VERSION_FLAG,
    is_any_change_detected,
    is_open,
    is_version,
)
from nightledger.model import Dimension
from nightledger.operators.joins import lookup_join


class RepeatedKeyError(ValueError):
    """Raised when a source has duplicate keys, which would fan out their history rows."""

    def __init__(
        self, dimension: Dimension, example_key: str | int, num_duplicate_keys: int
    ):
        super().__init__(
            f"{dimension.source_table} staged {num_duplicate_keys} keys more than once, "
            f"such as {example_key!r}"
        )
        self.repeated_keys = num_duplicate_keys


def require_unique_keys(staged: DataFrame, dimension: Dimension) -> None:
    duplicates = staged.groupBy(dimension.key).count().filter("count > 1").dropna()
    if examples := duplicates.orderBy(dimension.key).take(1):
        raise RepeatedKeyError(
            dimension, examples[0][dimension.key], duplicates.count()
        )


def refresh_history(
    history: DataFrame, staged: DataFrame, dimension: Dimension, run_time: datetime
) -> DataFrame:
    """Merge one nightly load into the history, tagging each row with its merge ``action``.

    ``staged`` has one row per non-null key, with the attributes, ``created_at`` (start of an
    initial version) and ``changed_at`` (start of any later one). Existing rows are tagged ``kept``,
    ``closed_by_change`` or ``closed_by_deletion``; inserted rows are tagged ``first_version``,
    ``new_version`` or ``deletion_marker``.
    """
    key, incoming = dimension.key, col("incoming")
    values = struct(*dimension.attributes, "changed_at").alias("incoming")
    is_deleted = incoming.isNull()
    is_version_row = is_version()
    flagged = lookup_join(history, staged.select(key, values), key).withColumns(
        {
            "differs": ~is_deleted
            & is_version_row
            & is_any_change_detected(dimension, "incoming"),
            "deleted": is_deleted,
            "closable": is_version_row & is_open(),
            "certain": _is_definitely_deleted(staged, dimension),
            "turning_point": coalesce(incoming["changed_at"], moment(run_time)),
        }
    )
    actions = """CASE
        WHEN differs THEN array(if(closable, 'closed_by_change', 'kept'), 'new_version')
        WHEN deleted
            THEN array(if(closable AND certain, 'closed_by_deletion', 'kept'), 'deletion_marker')
        ELSE array('kept') END"""
    is_insert = "action IN ('new_version', 'deletion_marker')"
    updated_history = flagged.withColumn("action", explode(expr(actions))).selectExpr(
        key,
        *(
            f"if(action = 'new_version', incoming.{name}, {name}) AS {name}"
            for name in dimension.attributes
        ),
        f"if({is_insert}, turning_point, effective_from) AS effective_from",
        f"""CASE WHEN {is_insert} THEN TIMESTAMP_NTZ '{OPEN_END}'
            WHEN action = 'kept' THEN effective_to
            ELSE turning_point - INTERVAL 1 SECOND END AS effective_to""",
        f"if(action = 'deletion_marker', '{TOMBSTONE_FLAG}', deleted_flg) AS deleted_flg",
        "action",
    )
    return updated_history.unionByName(_first_versions(history, staged, dimension))


def _first_versions(
    history: DataFrame, staged: DataFrame, dimension: Dimension
) -> DataFrame:
    versioned_keys = history.filter(is_version()).select(dimension.key).distinct()
    return lookup_join(staged, versioned_keys, dimension.key, "left_anti").select(
        *dimension.columns,
        col("created_at").alias("effective_from"),
        moment(OPEN_END).alias("effective_to"),
        lit(VERSION_FLAG).alias("deleted_flg"),
        lit("first_version").alias("action"),
    )


def _is_definitely_deleted(staged: DataFrame, dimension: Dimension) -> Column:
    """Check that an unmatched key is definitely absent: a null on either side could be any key.

    Implements SQL ``NOT IN`` null semantics with two counts, because Spark would evaluate
    ``NOT IN`` by broadcasting all staged keys.
    """
    if not dimension.key_may_be_null:
        return lit(True)
    counts = struct(count("*").alias("rows"), count(dimension.key).alias("keys"))
    staged_counts = staged.agg(counts).scalar()
    no_nulls = col(dimension.key).isNotNull() & (
        staged_counts["keys"] == staged_counts["rows"]
    )
    return no_nulls | (staged_counts["rows"] == 0)
