"""Predict the probability that a transaction is declined.

A logistic regression on amount, hour and operation type is adjusted by a per-card effect. Cards
with less data have their effect shrunk more strongly towards zero.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, expr, lit, rint, when

from nightledger.functions.amounts import log_amount
from nightledger.functions.times import HOUR_BANDS, hour_band
from nightledger.operators.joins import lookup_join
from nightledger.rules.operations import OPERATION_TYPES, rejected
from nightledger.session import materialize
from nightledger.sources.warehouse import Warehouse

# Knots of the linear spline on the log amount.
_AMOUNT_KNOTS = (0, 3, 6, 9, 12)
_FEATURE_EXPRESSIONS = (
    "size IS NULL",
    *(f"greatest(size - {knot}, 0)" for knot in _AMOUNT_KNOTS),
    *(f"band <=> {band}" for band in range(HOUR_BANDS)),
    *(f"kind <=> '{oper_type}'" for oper_type in OPERATION_TYPES),
)
# Prior precision (inverse variance) of the card effects. Higher values mean stronger shrinkage.
_CARD_EFFECT_PRECISION = 2.0


def train(warehouse: Warehouse, transactions: DataFrame) -> bool:
    """Fit and save the model and return True, or return False if either label class is missing."""
    examples = transactions.withColumns(
        {"label": rejected().cast("int"), **_input_columns()}
    )
    # The inputs have low cardinality, so fit on count-weighted groups instead of the fact rows.
    group_counts = materialize(examples.groupBy("label", *_input_columns()).count())
    if group_counts.select("label").distinct().count() < 2:
        return False
    regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
    model = regression.fit(group_counts.withColumn("features", _feature_vector()))

    probability = _sigmoid(col("log_odds"))
    posterior_precision = (
        F.sum(probability * (1 - probability)) + _CARD_EFFECT_PRECISION
    )
    effect = (F.sum(col("label") - probability) / posterior_precision).alias("effect")
    with warehouse.step() as step:
        per_card = _with_log_odds(examples, model).groupBy("card_num")
        step.replace("card_effects", per_card.agg(effect))
        folder = warehouse.new_folder("decline_model")
        model.save(folder)
        step.keep("decline_model", folder)
    return True


def score(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Add ``reject_probability`` using the latest model saved in the warehouse."""
    model = LogisticRegressionModel.load(*warehouse.folders("decline_model"))
    scored = _with_log_odds(transactions.withColumns(_input_columns()), model)
    probability = _sigmoid(col("log_odds") + coalesce("effect", lit(0.0)))
    return lookup_join(scored, warehouse.read("card_effects"), "card_num").select(
        *transactions.columns, probability.alias("reject_probability")
    )


def _input_columns() -> dict[str, Column]:
    return {
        "size": rint(10 * log_amount()) / 10,
        "band": hour_band("transaction_date"),
        "kind": when(col("oper_type").isin(*OPERATION_TYPES), col("oper_type")),
    }


def _feature_vector() -> Column:
    return array_to_vector(
        array(*(expr(f"double({term})") for term in _FEATURE_EXPRESSIONS))
    )


def _with_log_odds(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``log_odds`` using SQL arithmetic to avoid building a feature vector per row."""
    products = (
        f"{weight}D * double({term})"
        for weight, term in zip(model.coefficients, _FEATURE_EXPRESSIONS)
    )
    return df.withColumn("log_odds", expr(" + ".join(products)) + model.intercept)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
