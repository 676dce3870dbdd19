"""An exact similarity self-join for edit distance at most two, without comparing all pairs.

The shorter text of a pair is split into five segments. Two edits affect at most two of them, so the
other three occur unchanged in the longer text, at the same or slightly shifted offsets. Only texts
that share such a signature are compared, following the partition filter of Li et al. (2011).
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, levenshtein, substring, xxhash64

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 5


def find_similar_pairs(texts: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Find the unique pairs of texts that share a blocking key and are one or two edits apart.

    ``texts`` must be distinct. Returns the blocking key, ``text_a``, ``text_b`` and ``distance``.
    """
    segment_pairs = list(combinations(range(_NUM_SEGMENTS), 2))
    shorter_sigs = _deletion_signatures(
        texts, block_col, text_col, ((*pair, 0, 0) for pair in segment_pairs)
    )
    longer_sigs = _deletion_signatures(
        texts,
        block_col,
        text_col,
        (
            (*pair, *deltas)
            for pair in segment_pairs
            for deltas in _segment_length_deltas(*pair)
        ),
    )
    a, b = col("text_a"), col("text_b")
    return (
        shorter_sigs.withColumnRenamed(text_col, "text_a")
        # Spark underestimates the size of exploded rows and would otherwise broadcast them.
        .hint("merge")
        .join(
            longer_sigs.withColumnRenamed(text_col, "text_b"), ["remainder", block_col]
        )
        .filter((length(a) < length(b)) | (a < b))
        .select(block_col, a, b, levenshtein(a, b, MAX_EDIT_DISTANCE).alias("distance"))
        .filter("distance > 0")
        .distinct()
    )


def _segment_length_deltas(first: int, second: int) -> list[tuple[int, int]]:
    """Return the possible length changes of two edited segments in the longer text.

    Adjacent segments are treated as one span, which also covers both edits falling in one segment.
    """
    if second == first + 1:
        return [(0, delta) for delta in range(MAX_EDIT_DISTANCE + 1)]
    return [deltas for deltas in product((-1, 0, 1), repeat=2) if sum(deltas) >= 0]


def _deletion_signatures(
    texts: DataFrame,
    block_col: str,
    text_col: str,
    deletions: Iterable[tuple[int, int, int, int]],
) -> DataFrame:
    """Hash each text with two segments removed, once per (segment, segment, delta, delta)."""
    structs_sql = ", ".join(f"struct{deletion}" for deletion in deletions)
    exploded = texts.selectExpr(
        block_col,
        text_col,
        f"length({text_col}) AS size",
        f"inline(array({structs_sql})) AS (first, second, first_growth, second_growth)",
    )
    first = col("first")
    second = col("second")
    first_delta = col("first_growth")
    total_delta = first_delta + col("second_growth")
    shorter_length = col("size") - total_delta

    def offset(segment):
        return (shorter_length * segment / _NUM_SEGMENTS).cast("int")

    prefix = substring(text_col, 1, offset(first))
    middle = substring(
        text_col,
        offset(first + 1) + first_delta + 1,
        offset(second) - offset(first + 1),
    )
    suffix = substring(text_col, offset(second + 1) + total_delta + 1, col("size"))
    signature = xxhash64(
        block_col, shorter_length, first, second, prefix, middle, suffix
    )
    return exploded.select(block_col, text_col, signature.alias("remainder"))
