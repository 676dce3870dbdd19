"""A Bloom filter stored as a table, so it scales beyond one machine and is never broadcast.

Uses the split-block layout of Putze et al. (2007): a key hashes to one block of eight 64-bit words
and sets one bit in each. A new filter has capacity for two thirds more keys. At full capacity,
the false positive rate is about 0.4%.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, pmod, xxhash64

from nightledger.operators.joins import lookup_join, union_all

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_INITIAL_KEYS_PER_BLOCK = 24
_MAX_KEYS_PER_BLOCK = 40


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build one row per used block: its index, its words and the total ``blocks`` and ``keys``."""
    num_keys = df.count()
    num_blocks = num_keys // _INITIAL_KEYS_PER_BLOCK + 1
    return _merge_entries(_build_entries(df, key, num_blocks), num_blocks, num_keys)


def extend_filter(bloom: DataFrame, df: DataFrame, key: str) -> DataFrame | None:
    """Return the filter with the keys of ``df`` added, or None if that exceeds its capacity."""
    num_blocks, num_existing_keys = bloom.select("blocks", "keys").first() or (1, 0)
    num_keys = num_existing_keys + df.count()
    if num_keys > num_blocks * _MAX_KEYS_PER_BLOCK:
        return None
    return _merge_entries(
        union_all([bloom, _build_entries(df, key, num_blocks)]), num_blocks, num_keys
    )


def with_membership(
    df: DataFrame, key: str, bloom: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean membership column, which may have false positives but no false negatives."""
    num_blocks = bloom.agg(F.max("blocks")).scalar()
    all_set = reduce(
        and_,
        (col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(key).items()),
    )
    joined = lookup_join(
        df.withColumn("block", _block_index(key, num_blocks)), bloom, "block"
    )
    return joined.select(*df.columns, coalesce(all_set, lit(False)).alias(output_col))


def _build_entries(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    masks = (mask.alias(word) for word, mask in _bit_masks(key).items())
    return df.dropna(subset=key).select(
        _block_index(key, lit(num_blocks)).alias("block"), *masks
    )


def _merge_entries(entries: DataFrame, num_blocks: int, num_keys: int) -> DataFrame:
    sizes = {"blocks": lit(num_blocks).cast("long"), "keys": lit(num_keys).cast("long")}
    words = (bit_or(word).alias(word) for word in _WORD_COLUMNS)
    return entries.groupBy("block").agg(*words).withColumns(sizes)


def _block_index(key: str, num_blocks: Column) -> Column:
    return pmod(xxhash64(lit("block"), key), num_blocks)


def _bit_masks(key: str) -> dict[str, Column]:
    return {
        word: expr(f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {6 * i}) & 63))")
        for i, word in enumerate(_WORD_COLUMNS)
    }
