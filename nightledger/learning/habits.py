"""Anomaly scoring of transactions against per-card usage profiles.

Each transaction is compared with the card's other transactions. The card's statistics are smoothed
with a global prior so that a short history carries little weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from nightledger.functions.amounts import log_amount
from nightledger.functions.times import hour_band
from nightledger.operators.joins import lookup_join
from nightledger.session import materialize

# Weight of the global prior in each card's profile, as a pseudo-count of transactions.
_HABIT_PRIOR = 5


def score(transactions: DataFrame) -> DataFrame:
    """Add amount, hour and city scores and their sum, ``anomaly_score``.

    Requires a ``city`` column. Each score is the log-likelihood ratio of the card's typical value
    to the observed one, or zero if the value is unknown.
    """
    context = struct(hour_band("transaction_date").alias("band"), "city")
    features = transactions.withColumns({"size": log_amount(), "setting": context})
    # Aggregate to one row per card, hour band and city, regardless of transaction volume.
    context_stats = materialize(
        features.groupBy("card_num", "setting").agg(
            count("*").alias("rows"),
            count("size").alias("sizes"),
            F.sum("size").alias("sum"),
            F.sum(col("size") ** 2).alias("squares"),
        )
    )
    card_window = Window.partitionBy("card_num")
    moments = {
        name: F.sum(name).over(card_window) for name in ("sizes", "sum", "squares")
    }
    profiles = _with_rarity_scores(
        context_stats, {"hour_score": "band", "city_score": "city"}
    )
    score_cols = ["amount_score", "hour_score", "city_score"]
    return (
        lookup_join(features, profiles.withColumns(moments), ["card_num", "setting"])
        .withColumn("amount_score", _amount_anomaly_score(context_stats))
        .select(*transactions.columns, *score_cols)
        .fillna(0.0, score_cols)
        .withColumn("anomaly_score", sum(map(col, score_cols)))
    )


def _with_rarity_scores(
    context_stats: DataFrame, score_fields: dict[str, str]
) -> DataFrame:
    """Add a per-card rarity score for each ``setting`` field listed in ``score_fields``."""
    total_count = context_stats.agg(F.sum("rows")).scalar()
    profiles = context_stats.select("*", "setting.*")
    for name, field in score_fields.items():
        prior = _HABIT_PRIOR * F.sum("rows") / total_count
        priors = context_stats.groupBy(f"setting.{field}").agg(prior.alias(name))
        profiles = lookup_join(profiles, priors, field)

    card_window = Window.partitionBy("card_num")
    weights, rarity_scores = {}, {}
    for name, field in score_fields.items():
        value_count = F.sum("rows").over(Window.partitionBy("card_num", field))
        weights[name] = value_count - 1 + col(name)
        non_null_count = F.sum(when(col(field).isNotNull(), col("rows"))).over(
            card_window
        )
        mean_weight = F.sum(col("rows") * col(name)).over(card_window) / non_null_count
        rarity_scores[name] = greatest(log(mean_weight / col(name)), lit(0.0))
    scored = (
        profiles.repartition("card_num").withColumns(weights).withColumns(rarity_scores)
    )
    return scored.drop(*score_fields.values())


def _amount_anomaly_score(context_stats: DataFrame) -> Column:
    def leave_one_out_mean(sum_col: str, value: Column) -> Column:
        global_mean = context_stats.agg(
            try_divide(F.sum(sum_col), F.sum("sizes"))
        ).scalar()
        return (col(sum_col) - value + _HABIT_PRIOR * global_mean) / (
            col("sizes") - 1 + _HABIT_PRIOR
        )

    log_value = col("size")
    mean = leave_one_out_mean("sum", log_value)
    variance = greatest(
        leave_one_out_mean("squares", log_value**2) - mean**2, lit(0.01)
    )
    # Student's t with 9 degrees of freedom: its heavy tails keep an outlier amount from dominating
    # the other scores.
    return 5 * log1p((log_value - mean) ** 2 / variance / 9)
