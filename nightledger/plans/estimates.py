"""Approximate queries that use mergeable sketches to avoid shuffling every transaction."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from nightledger.functions.amounts import AMOUNT_TYPE
from nightledger.functions.times import day_of
from nightledger.operators.bloom import build_filter, extend_filter, with_membership
from nightledger.rules.operations import filter_card_operations
from nightledger.sources.inbox import TRANSACTION_FILES, read_pending_rows
from nightledger.sources.parsing import parse_transactions
from nightledger.sources.summaries import keep_summary
from nightledger.sources.warehouse import Location, Warehouse

TRAILING_DAYS = (1, 7, 30)
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# These sketch sizes give about 0.6% error on distinct counts and 0.02% on ranks. Frequency error
# is at most 7% of the heavy-hitter threshold.
_HLL_PRECISION = 15
_KLL_SIZE = 16_384
_TRACKED_KEYS_PER_HEAVY_KEY = 50

_MERGE_GROUPS = 256


def approx_active_cards(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate distinct active cards per day and over trailing 7-day and 30-day windows.

    One HyperLogLog sketch is stored per day, and the windows are computed from those alone. Each
    call merges in only the transactions loaded since the previous call.
    """

    def update_sketches(stored: DataFrame | None, new_txns: DataFrame) -> DataFrame:
        # Hash the card number first, because the sketch ignores empty strings.
        sketch = hll_sketch_agg(xxhash64("card_num"), _HLL_PRECISION).alias("sketch")
        txn_day = day_of("transaction_date").alias("txn_day")
        updates = filter_card_operations(new_txns).groupBy(txn_day).agg(sketch)
        if stored is None:
            return updates
        return (
            stored.union(updates)
            .groupBy("txn_day")
            .agg(hll_union_agg("sketch").alias("sketch"))
        )

    sketches = keep_summary(
        Warehouse.open(spark, location), "daily_card_sketches", update_sketches
    )

    def estimate_distinct_cards(days: int) -> Column:
        merged_sketch = hll_union_agg(when(col("age") < days, col("sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"cards_{days}d")

    return (
        sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(TRAILING_DAYS) - 1)))
        )
        .groupBy(date_add("txn_day", "age").alias("txn_day"))
        .agg(
            F.min("age").alias("youngest"), *map(estimate_distinct_cards, TRAILING_DAYS)
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def approx_amount_quantiles(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate amount percentiles per operation type and result, for use as alert thresholds.

    The KLL sketch stores integer cents, so every estimate is an amount present in the data.
    """
    group_cols = ["oper_type", "oper_result"]
    facts = Warehouse.open(spark, location).read("fact_transactions")
    cents = (col("amount") * 100).cast("long")
    sketches = (
        facts.filter(col("amount").isNotNull())
        .groupBy(*group_cols, _merge_bucket())
        .agg(kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"))
        .groupBy(group_cols)
        .agg(expr("kll_merge_agg_bigint(sketch)").alias("sketch"))
    )

    def estimate_quantile(rank: float) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(rank))
        return (quantile_cents.cast("decimal(18,0)") / 100).cast(AMOUNT_TYPE)

    return sketches.select(
        *group_cols,
        kll_sketch_get_n_bigint("sketch").alias("transactions"),
        *(estimate_quantile(rank).alias(name) for name, rank in QUANTILES.items()),
    )


def approx_heavy_keys(
    spark: SparkSession, location: Location, share: float = 0.005
) -> DataFrame:
    """Find the cards and terminals with at least ``share`` of all transactions, in one scan.

    The cutoff is 10% below ``share``, a margin that exceeds the sketch's error bound.
    """
    cutoff = 0.9 * share
    max_tracked_keys = math.ceil(_TRACKED_KEYS_PER_HEAVY_KEY / share)
    # At most 1 / cutoff keys can reach the cutoff, so a top-k of that size includes them all.
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {math.ceil(1 / cutoff)})"
    )
    return (
        Warehouse.open(spark, location)
        .read("fact_transactions")
        .groupBy(_merge_bucket())
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(card_num, {max_tracked_keys}) AS card"),
            expr(f"approx_top_k_accumulate(terminal, {max_tracked_keys}) AS terminal"),
        )
        .unpivot("rows", ["card", "terminal"], "entity", "sketch")
        .groupBy("entity")
        .agg(F.sum("rows").alias("rows"), expr(top_k_expr).alias("keys"))
        .selectExpr("rows", "entity", "inline(keys) AS (entity_key, estimated_rows)")
        .filter(
            col("entity_key").isNotNull()
            & (col("estimated_rows") >= cutoff * col("rows"))
        )
        .drop("rows")
    )


def approx_known_id_screen(spark: SparkSession, location: Location) -> DataFrame:
    """Check pending transaction ids against a stored Bloom filter of already loaded ids.

    An id that is not ``maybe_known`` is definitely new and needs no lookup in the fact table. The
    filter is updated incrementally and rebuilt only when it exceeds its capacity.
    """
    warehouse = Warehouse.open(spark, location)
    key = "transaction_id"

    def update_filter(stored: DataFrame | None, new_txns: DataFrame) -> DataFrame:
        extended = None if stored is None else extend_filter(stored, new_txns, key)
        return extended or build_filter(warehouse.read("fact_transactions"), key)

    bloom_filter = keep_summary(warehouse, "known_id_filter", update_filter)
    lines = parse_transactions(
        read_pending_rows(warehouse, TRANSACTION_FILES), require_id=True
    ).good
    incoming_ids = lines.groupBy(key).agg(count("*").alias("good_lines"))
    return with_membership(incoming_ids, key, bloom_filter, "maybe_known")


def _merge_bucket() -> Column:
    """Return the bucket key for two-stage aggregation, so no single task merges every sketch."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
