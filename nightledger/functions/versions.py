"""Predicates and sort keys for SCD Type 2 history rows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from nightledger.functions.times import OPEN_END, moment
from nightledger.model import Dimension

# Values of deleted_flg for a regular version and a tombstone.
VERSION_FLAG = "N"
TOMBSTONE_FLAG = "Y"


def is_open() -> Column:
    return col("effective_to") == moment(OPEN_END)


def is_version() -> Column:
    return col("deleted_flg") == VERSION_FLAG


def is_tombstone() -> Column:
    return col("deleted_flg") == TOMBSTONE_FLAG


def precedence(dimension: Dimension) -> Column:
    """Return a history row as a struct sort key, where the maximum takes precedence.

    Rows are ordered by ``effective_from``. Ties are broken by the remaining columns in table order,
    with nulls sorting lowest.
    """
    return struct("effective_from", *dimension.columns, "effective_to", "deleted_flg")


def is_change_detected(
    dimension: Dimension, attribute: str, old_col: str, new_col: str
) -> Column:
    """Check whether the nightly load detects an attribute change from ``old_col`` to ``new_col``."""
    non_null_col = old_col if attribute == dimension.notices_clearing else new_col
    return expr(f"{non_null_col} IS NOT NULL AND {old_col} IS DISTINCT FROM {new_col}")


def is_any_change_detected(dimension: Dimension, incoming_col: str) -> Column:
    """Apply nightly change detection to a history row and a struct column of new attributes."""
    conditions = (
        is_change_detected(dimension, name, name, f"{incoming_col}.{name}")
        for name in dimension.attributes
    )
    return reduce(or_, conditions)


def with_printable_end(history: DataFrame) -> DataFrame:
    """Cast ``effective_to`` to string, because pandas cannot represent the year 9999."""
    return history.withColumn("effective_to", col("effective_to").cast("string"))
