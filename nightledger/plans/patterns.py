"""Detect suspicious card usage patterns beyond the report's three event types."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hour,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from nightledger.functions.amounts import total
from nightledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    day_of,
    epoch_seconds,
    seconds_interval,
    time_bucket,
)
from nightledger.functions.versions import is_version
from nightledger.model import CARDS, TERMINALS, Dimension
from nightledger.operators.joins import lookup_join, union_all
from nightledger.operators.sequences import match_neighbours
from nightledger.operators.slices import HOT_VERSIONS_THRESHOLD, TimeSlices
from nightledger.operators.timeline import Timeline
from nightledger.rules import city_hops
from nightledger.rules.holders import materialize_client_cards
from nightledger.rules.operations import (
    WITHDRAWAL,
    filter_card_operations,
    card_slices,
    rejected,
    is_successful,
)
from nightledger.session import materialize
from nightledger.sources.warehouse import Location, Warehouse


def fraud_amount_guessing(
    spark: SparkSession, location: Location, tries: int = 3, within: int = 20 * MINUTE
) -> DataFrame:
    """Detect card limit probing: rejected attempts with decreasing amounts, then a success.

    The success must directly follow ``tries`` rejections, the first at most ``within`` seconds
    earlier. Exact duplicate rows count once.
    """
    operations = filter_card_operations(
        Warehouse.open(spark, location).read("fact_transactions")
    )
    # A match spans at most two adjacent buckets, so only pairs with enough rejections need sorting.
    # Rows on either side of a pruned bucket are too far apart to produce a false match.
    bucketed = operations.withColumn("bucket", time_bucket("transaction_date", within))
    candidate_buckets = (
        bucketed.filter(rejected())
        .selectExpr("card_num", "explode(array(bucket - 1, bucket)) AS pair")
        .groupBy("card_num", "pair")
        .count()
        .filter(col("count") >= tries)
        .selectExpr("card_num", "explode(array(pair, pair + 1)) AS bucket")
    )
    candidates = lookup_join(
        bucketed, materialize(candidate_buckets), ["card_num", "bucket"], "left_semi"
    )

    lag_specs = {
        f"refused_{offset}": ("refused", -offset) for offset in range(1, tries + 1)
    }
    amount_cols = ["amount", *lag_specs]
    pattern = is_successful() & (
        col("transaction_date") <= col("first_try_at") + seconds_interval(within)
    )
    for later, earlier in pairwise(amount_cols):
        pattern &= col(later) < col(earlier)
    return match_neighbours(
        candidates.distinct().withColumn("refused", when(rejected(), col("amount"))),
        card_slices(operations),
        "card_num",
        ["transaction_date", "transaction_id", "amount", "oper_result"],
        lag_specs | {"first_try_at": ("transaction_date", -tries)},
        pattern,
    ).selectExpr(
        "card_num",
        "transaction_id",
        "transaction_date AS event_dt",
        "amount",
        "first_try_at",
        f"{amount_cols[-1]} AS first_amount",
    )


def card_velocity_alerts(
    spark: SparkSession, location: Location, threshold: int = 10
) -> DataFrame:
    """Flag days on which a card has ``threshold`` or more operations in a sliding one-hour window.

    Duplicate rows count once. Operations are pre-aggregated per second, and each day includes the
    last hour of the previous day, so no window partition exceeds 90,000 rows even for a hot card.
    """
    operations = filter_card_operations(
        Warehouse.open(spark, location).read("fact_transactions")
    )
    event_day = day_of("transaction_date")
    event_and_next_day = array(event_day, date_add(event_day, 1))
    days = when(hour("transaction_date") == 23, event_and_next_day).otherwise(
        array(event_day)
    )
    by_day = operations.withColumn("txn_day", explode(days)).withColumn(
        "card_day", xxhash64("card_num", "txn_day")
    )
    # Few (card, day) pairs reach the threshold, and counting by hash is a cheap prefilter.
    candidate_days = (
        by_day.groupBy("card_day").count().filter(col("count") >= threshold)
    )
    per_second = (
        lookup_join(by_day, materialize(candidate_days), "card_day", "left_semi")
        .distinct()
        .groupBy("card_num", "txn_day", "transaction_date")
        .agg(count("*").alias("rows"))
        .withColumn("second", epoch_seconds("transaction_date"))
    )
    # Subtracting two running sums takes linear time; a sliding frame would re-sum the hour per row.
    window = Window.partitionBy("card_num", "txn_day").orderBy("second")
    running_count = F.sum("rows").over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = F.sum("rows").over(
        window.rangeBetween(Window.unboundedPreceding, -HOUR)
    )
    return (
        per_second.withColumn(
            "hour_count", running_count - coalesce(expired_count, lit(0))
        )
        .filter((col("hour_count") >= threshold) & (col("txn_day") == event_day))
        .groupBy("card_num", "txn_day")
        .agg(
            F.max("hour_count").alias("peak_count"),
            max_by("transaction_date", struct("hour_count", -col("second"))).alias(
                "peak_at"
            ),
            F.sum("rows").alias("alert_rows"),
        )
    )


def use_after_deletion(spark: SparkSession, location: Location) -> DataFrame:
    """Find cards and terminals that were used while their deletion marker was in effect."""
    warehouse = Warehouse.open(spark, location)

    def find_uses_while_deleted(
        entity: str, key: str, dimension: Dimension
    ) -> DataFrame:
        timeline = Timeline.of_deletions(warehouse.read(dimension.history), dimension)
        matched = timeline.while_deleted(
            warehouse.read("fact_transactions"), key, "transaction_date"
        )
        return matched.withColumns({"entity": lit(entity), "entity_key": col(key)})

    return (
        find_uses_while_deleted("card", "card_num", CARDS)
        .unionByName(find_uses_while_deleted("terminal", "terminal", TERMINALS))
        .groupBy("entity", "entity_key")
        .agg(
            count("*").alias("uses"),
            F.min("transaction_date").alias("first_use"),
            F.max("transaction_date").alias("last_use"),
            total().alias("amount"),
        )
    )


def cash_out_after_phone_change(
    spark: SparkSession, location: Location, within: int = 72 * HOUR
) -> DataFrame:
    """Aggregate cash withdrawals in the ``within`` seconds after each client phone number change.

    A new number followed by withdrawals is a typical account takeover pattern.
    """
    warehouse = Warehouse.open(spark, location)
    changes = materialize(_phone_changes(warehouse.read("clients_hist")))
    successful = warehouse.read("fact_transactions").filter(is_successful())
    cards = materialize_client_cards(warehouse, changes.select("client_id").distinct())
    withdrawals = (
        lookup_join(
            successful.filter(col("oper_type") == WITHDRAWAL),
            cards,
            "card_num",
            "inner",
        )
        .groupBy("client_id", "transaction_date")
        .agg(count("*").alias("withdrawals"), F.sum("amount").alias("amount"))
        .withColumn("bucket", time_bucket("transaction_date", within))
    )
    # The period after a change spans at most two buckets, so limit the range join to those.
    bucket = time_bucket("changed_at", within)
    periods = changes.withColumn("bucket", explode(array(bucket, bucket + 1)))
    txn_time = col("transaction_date")
    changed_at = col("changed_at")
    in_period = (txn_time >= changed_at) & (
        txn_time < changed_at + seconds_interval(within)
    )
    matched = lookup_join(
        withdrawals, periods, ["client_id", "bucket"], "inner", in_period
    )
    return (
        union_all([changes, matched])
        .groupBy(changes.columns)
        .agg(
            expr("coalesce(sum(withdrawals), 0) AS withdrawals"),
            total().alias("amount"),
        )
    )


def common_points_of_use(
    spark: SparkSession, location: Location, days: int = 7
) -> DataFrame:
    """Score terminals by the number of cards whose first city hop came soon after using them.

    City hops suggest a cloned card, so this looks for the point of compromise. A card is
    ``exposed`` at a terminal if it was used there in the ``days`` before its first hop began. The
    hop's own two operations are excluded; otherwise a terminal would score just for being far from
    its customers. ``excess`` is the z-score of a terminal's exposed card count against the count
    expected from its total number of cards.
    """
    warehouse = Warehouse.open(spark, location)
    operations = filter_card_operations(warehouse.read("fact_transactions"))
    hops = city_hops.as_of_findings(warehouse, operations)
    hop_start = col("event_dt") - col("seconds_since") * seconds_interval(1)
    first_hops = materialize(
        hops.groupBy("card_num").agg(F.min(hop_start).alias("first_hop"))
    )
    txn_time = col("transaction_date")
    first_hop = col("first_hop")
    in_lookback = (txn_time < first_hop) & (
        txn_time >= first_hop - seconds_interval(days * DAY)
    )
    terminals = materialize(
        lookup_join(
            operations.filter(col("terminal").isNotNull()), first_hops, "card_num"
        )
        .groupBy("terminal", "card_num")
        .agg(bool_or(in_lookback).alias("exposed"))
        .groupBy("terminal")
        .agg(count("*").alias("cards"), count_if("exposed").alias("exposed"))
    )
    baseline_rate = terminals.agg(F.sum("exposed") / F.sum("cards")).scalar()
    expected = col("cards") * baseline_rate
    z_score = try_divide(
        col("exposed") - expected, sqrt(expected * (1 - baseline_rate))
    )
    return terminals.filter("exposed > 0").withColumn("excess", z_score)


def _phone_changes(history: DataFrame) -> DataFrame:
    versions = history.filter(is_version()).dropna(subset=["phone", "effective_from"])
    phones = versions.groupBy(
        "client_id", col("effective_from").alias("changed_at")
    ).agg(F.max("phone").alias("new_phone"))
    return match_neighbours(
        phones,
        TimeSlices.measure(
            versions, "client_id", "effective_from", HOT_VERSIONS_THRESHOLD
        ),
        "client_id",
        ["changed_at"],
        {"old_phone": ("new_phone", -1)},
        col("old_phone") != col("new_phone"),
    ).select("client_id", "changed_at", "old_phone", "new_phone")
