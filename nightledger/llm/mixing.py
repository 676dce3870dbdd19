"""Temperature-based mixing of the sources in a corpus.

A source's weight is its share of the tokens raised to an exponent, then normalised: 1 preserves the
original distribution, 0 gives uniform weights. The exponent is lowered until the weights reach a
target entropy, or until the smallest source would exceed the epoch limit. Each source is then split
into blocks, which are read in a new random order every epoch until its token quota is filled.

Tokens are whitespace-delimited.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    ln,
    md5,
    pmod,
    sequence,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from nightledger.llm.expressions import count_words, text_or_empty
from nightledger.llm.tables import (
    broadcast_if_small,
    alias_passthrough_columns,
    restore_columns_with_results,
)
from nightledger.operators.joins import lookup_join
from nightledger.session import materialize

SCHEDULE_COLUMNS = (
    "n_tokens",
    "n_taken",
    "epoch",
    "block",
    "token_offset",
    "position",
    "weight",
    "exponent",
)

# Each Spark job evaluates every midpoint reachable within this many bisection steps.
_BISECTIONS_PER_JOB = 6
_SEARCH_JOBS = 4


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    block_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` (doc_id, text, source), returning one row for each read of a document.

    ``budget`` is in tokens and defaults to the corpus size; ``target_entropy`` is a fraction of
    the entropy of uniform weights. These columns are added, replacing any of the same name:

    - ``n_tokens``: the document's token count.
    - ``n_taken``: equal to ``n_tokens``, but capped in a source's last document so that the
      source's total is its ``weight`` times the budget, rounded.
    - ``epoch`` (zero-based) and ``block``: the pass over the source and the document's block.
    - ``token_offset``: the number of tokens read from the source before this row.
    - ``position``: from 0 to 1. Ordering by position, source and token_offset interleaves whole
      blocks so that every contiguous range of the mix follows the weights.
    - ``weight`` and ``exponent``: the source's sampling weight and the exponent used to compute it.

    Documents with null text or no tokens are dropped; an empty corpus gives an empty result. Text
    is never truncated. Null is a valid source or id, and duplicate rows count as separate
    documents. Sources of equal size get equal weights, and the order depends on the seed but not on
    partitioning. Raises ValueError if the budget exceeds ``max_epochs`` times the corpus size.
    """
    keyed_docs = alias_passthrough_columns(docs).withColumns(
        {
            "stream": md5(to_json(struct("source"))),
            "n_tokens": count_words(text_or_empty()),
            "lot": xxhash64(lit(seed), "doc_id", "text"),
        }
    )
    doc_sizes = materialize(keyed_docs.select("stream", "n_tokens", "lot")).filter(
        "n_tokens > 0"
    )
    sources = materialize(
        doc_sizes.groupBy("stream").agg(F.sum("n_tokens").alias("tokens"))
    )
    n_sources, total_tokens = sources.agg(
        count("*"), coalesce(F.sum("tokens"), lit(0))
    ).first()
    budget = total_tokens if budget is None else budget
    if total_tokens and budget > max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens are more than {max_epochs} epochs of {total_tokens}"
        )

    exponent = solve_exponent(sources, budget, target_entropy, max_epochs)
    raw_weight = F.pow("tokens", exponent)
    weight = raw_weight / lit(sources.agg(F.sum(raw_weight)).first()[0]).cast("double")
    quotas = sources.withColumns(
        {
            "weight": F.round(weight, 12),
            "quota": F.round(weight * budget).cast("long"),
            "n_blocks": ceil(col("tokens") / block_tokens),
        }
    ).filter("quota > 0")
    quotas = broadcast_if_small(quotas, n_sources)

    def assign_blocks(df: DataFrame) -> DataFrame:
        block = pmod("lot", "n_blocks")
        return lookup_join(df, quotas, "stream", "inner").withColumn("block", block)

    block_schedule = materialize(_permute_blocks(assign_blocks(doc_sizes), seed))
    offset_in_block = _tokens_before(
        "n_tokens", ["stream", "block", "epoch"], xxhash64("lot", "epoch")
    )
    mixed = (
        assign_blocks(keyed_docs)
        .join(block_schedule, ["stream", "block"])
        .withColumn("token_offset", col("block_offset") + offset_in_block)
        .withColumns(
            {
                "n_taken": least("n_tokens", col("quota") - col("token_offset")),
                "position": col("block_offset") / col("quota"),
                "exponent": lit(exponent),
            }
        )
        .filter("n_taken > 0")
    )
    return restore_columns_with_results(mixed, docs, *SCHEDULE_COLUMNS)


def solve_exponent(
    sources: DataFrame, budget: int, target_entropy: float, max_epochs: float
) -> float:
    """Bisect for the smallest exponent, capped at 1, that satisfies the entropy and epoch limits.

    Entropy and the maximum epoch count both decrease as the exponent increases. ``sources`` has one
    row per source with its ``tokens`` count. It is not collected to the driver, since sources can
    have high cardinality (e.g. one per web domain).
    """
    low, high = 0.0, 1.0
    for _ in range(_SEARCH_JOBS):
        steps = 2**_BISECTIONS_PER_JOB
        candidates = [low + (high - low) * step / steps for step in range(1, steps)]
        raw_weight = F.pow("tokens", "exponent")
        metrics = (
            sources.withColumn("exponent", explode(lit(candidates)))
            .groupBy("exponent")
            .agg(
                count("*"),
                ln(F.sum(raw_weight))
                - F.sum(raw_weight * ln(raw_weight)) / F.sum(raw_weight),
                F.max(raw_weight / col("tokens")) / F.sum(raw_weight) * budget,
            )
        )
        exceeds_limits = {
            exponent: n == 1
            or entropy > target_entropy * math.log(n)
            or epochs > max_epochs
            for exponent, n, entropy, epochs in metrics.collect()
        }
        for _ in range(_BISECTIONS_PER_JOB):
            mid = (low + high) / 2
            low, high = (mid, high) if exceeds_limits.get(mid, True) else (low, mid)
    return high


def _permute_blocks(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Permute each source's blocks per epoch and return the ``block_offset`` of every block that
    starts within the source's quota.

    A source's n blocks are hashed into about sqrt(n) buckets (the ``shelf`` column). Offsets are
    prefix sums within and then across buckets, so no single task sorts all blocks of a large source.
    """
    epochs = sequence(lit(0), ceil(col("quota") / col("tokens")).cast("int") - 1)
    blocks = (
        doc_sizes.groupBy("stream", "block", "tokens", "quota", "n_blocks")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("epoch", explode(epochs))
        .withColumn("lot", xxhash64(lit(seed), "stream", "epoch", "block"))
        .withColumn("shelf", pmod("lot", ceil(sqrt("n_blocks"))))
    )
    bucket_keys = ["stream", "epoch", "shelf"]
    bucket_offsets = (
        blocks.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *bucket_keys,
            _tokens_before("size", ["stream", "epoch"], "shelf").alias("shelf_offset"),
        )
    )
    offset_in_epoch = col("shelf_offset") + _tokens_before(
        "size", bucket_keys, "lot", "block"
    )
    return (
        blocks.join(bucket_offsets, bucket_keys)
        .withColumn("block_offset", col("epoch") * col("tokens") + offset_in_epoch)
        .filter("block_offset < quota")
        .select("stream", "block", "epoch", "block_offset")
    )


def _tokens_before(
    size_col: str, partition_by: list[str], *order_by: str | Column
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(size_col).over(window) - col(size_col)
