"""Joins and unions."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, explode, expr, least, lit, sequence

_COPIES_PER_ARRAY = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table on identically named join keys.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    their own shuffle, which is not the case for a table grouped by the join key. Also joining on
    a hash of the key forces dedicated shuffles for every lookup. Spark still broadcasts the lookup
    table instead when its runtime size allows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_table_{key}" for key in keys}
    seed = zlib.crc32(",".join(lookup.columns).encode())
    hashes = [
        f"xxhash64({seed}, {', '.join(names)})" for names in (keys, aliases.values())
    ]
    join_condition = expr(
        " AND ".join(" = ".join(pair) for pair in (hashes, *aliases.items()))
    )
    if condition is not None:
        join_condition &= condition
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its positive ``count_col``, exploding in chunks to bound array size."""
    count = col(count_col)
    offsets = sequence(lit(0).cast("long"), count - 1, lit(_COPIES_PER_ARRAY))
    chunk_size = least(count - col("_offset"), lit(_COPIES_PER_ARRAY)).cast("int")
    return (
        df.withColumn("_offset", explode(offsets))
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .drop(count_col, "_offset", "_copy")
    )
