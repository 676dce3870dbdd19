"""String expressions for names, card numbers and cell values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

NAME_PARTS = ("last_name", "first_name", "patronymic")


def full_name() -> Column:
    """Concatenate last name, first name and patronymic with spaces. A null part becomes an empty
    string, so its separator is kept."""
    return concat_ws(" ", *(coalesce(part, lit("")) for part in NAME_PARTS))


def normalize_name(name: Column) -> Column:
    """Lowercase and trim the name, collapsing repeated spaces."""
    return trim(regexp_replace(lower(name), " +", " "))


def bare_card() -> Column:
    """Trim the padding from a stored card number to match the format used in transactions."""
    return trim("card_num").alias("card_num")


def get_cell(cells_col: str, index: int, null_values: Sequence[str] = ("",)) -> Column:
    """Return the cell at a zero-based index, or null if it is absent or in ``null_values``."""
    value = get(cells_col, index)
    return when(~value.isin(*null_values), value)
