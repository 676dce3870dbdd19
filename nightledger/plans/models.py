"""ML jobs: decline prediction, card segmentation, volume forecasting and anomaly scoring."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    log,
    make_dt_interval,
    stddev_pop,
    try_divide,
    weekday,
    when,
)

from nightledger.functions.amounts import log_amount
from nightledger.functions.times import hour_start, moment
from nightledger.learning import declines, habits
from nightledger.rules.city_hops import with_city
from nightledger.rules.operations import (
    CASH_OPERATIONS,
    filter_card_operations,
    rejected,
    is_successful,
)
from nightledger.session import materialize
from nightledger.sources.warehouse import Location, Warehouse

DEFAULT_DECLINE_CUTOFF = datetime(2024, 2, 15)
DEFAULT_TRAINING_PERIOD = (datetime(2024, 1, 1), datetime(2024, 2, 23))


def decline_model(
    spark: SparkSession, location: Location, cutoff: datetime = DEFAULT_DECLINE_CUTOFF
) -> DataFrame:
    """Train a decline model on the operations before ``cutoff`` and score those from then on.

    Holdout labels never leak into the model, so ``rejected`` supports out-of-sample evaluation.
    """
    warehouse = Warehouse.open(spark, location)
    labelled = warehouse.read("fact_transactions").filter(is_successful() | rejected())
    is_training = col("transaction_date") < moment(cutoff)
    if declines.train(warehouse, labelled.filter(is_training)):
        scored = declines.score(warehouse, labelled.filter(~is_training))
    else:
        scored = labelled.filter(~is_training).withColumn(
            "reject_probability", lit(0.5)
        )
    return scored.withColumn("rejected", rejected()).select(
        "transaction_id",
        "transaction_date",
        "card_num",
        "rejected",
        "reject_probability",
    )


def card_segments(
    spark: SparkSession, location: Location, num_segments: int = 5
) -> DataFrame:
    """Cluster cards by activity, amounts, cash and night use, as peer groups for thresholds."""
    operations = filter_card_operations(
        Warehouse.open(spark, location).read("fact_transactions")
    )
    features = {
        "log_count": log(count("*")),
        "mean_log_amount": avg(log_amount()),
        "cash_share": count_if(col("oper_type").isin(*CASH_OPERATIONS)) / count("*"),
        "night_share": count_if(hour("transaction_date") < 6) / count("*"),
    }
    cards = materialize(
        operations.filter(col("amount").isNotNull())
        .groupBy("card_num")
        .agg(*(feature.alias(name) for name, feature in features.items()))
    )
    stddevs = (
        cards.agg(*(stddev_pop(name).alias(name) for name in features)).first().asDict()
    )
    scaled = [
        col(name) / stddev for name, stddev in stddevs.items() if (stddev or 0) > 1e-12
    ]
    if not scaled:
        return cards.withColumn("segment", lit(0))
    card_vectors = cards.withColumn("features", array_to_vector(array(*scaled)))
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", seed=1, maxIter=100, tol=0.01
    )
    return kmeans.fit(card_vectors).transform(card_vectors).drop("features")


def hourly_volume_forecast(
    spark: SparkSession,
    location: Location,
    training_period: tuple[datetime, datetime] = DEFAULT_TRAINING_PERIOD,
    horizon: int = 168,
) -> DataFrame:
    """Forecast hourly transaction counts for ``horizon`` hours after the training period.

    Each forecast is the weekday mean multiplied by an hour-of-day seasonal factor. Comparing it
    with the ``actual`` count reveals incomplete or inflated daily files.
    """
    start, cutoff = training_period
    end = cutoff + timedelta(hours=horizon)
    event_time = col("transaction_date")
    hourly_counts = (
        Warehouse.open(spark, location)
        .read("fact_transactions")
        .filter((event_time >= moment(start)) & (event_time < moment(end)))
        .groupBy(hour_start("transaction_date").alias("hour_start"))
        .agg(count("*").alias("actual"))
    )
    time_spine = spark.range((end - start) // timedelta(hours=1)).select(
        (moment(start) + make_dt_interval(hours=col("id").cast("int"))).alias(
            "hour_start"
        )
    )
    # The windows below process one row per calendar hour, regardless of the fact table's size.
    is_training = col("hour_start") < moment(cutoff)
    train_count = when(is_training, col("actual"))
    by_weekday = Window.partitionBy(weekday(col("hour_start").cast("date")))
    by_hour = Window.partitionBy(hour("hour_start"))
    seasonal_factor = try_divide(
        F.sum(train_count).over(by_hour),
        F.sum(when(is_training, col("level"))).over(by_hour),
    )
    return (
        time_spine.join(hourly_counts, "hour_start", "left")
        .fillna({"actual": 0})
        .withColumn("level", avg(train_count).over(by_weekday))
        .withColumn("forecast", coalesce(col("level") * seasonal_factor, lit(0.0)))
        .filter(~is_training)
        .drop("level")
    )


def transaction_anomaly_scores(spark: SparkSession, location: Location) -> DataFrame:
    """Score how anomalous each transaction's amount, hour and city are for its card.

    Detects fraud that the three rules do not cover; see ``learning.habits``.
    """
    warehouse = Warehouse.open(spark, location)
    return habits.score(with_city(warehouse, warehouse.read("fact_transactions")))
