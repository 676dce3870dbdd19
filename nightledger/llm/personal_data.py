"""Detect personal data (PII) with a weakly supervised classifier that needs no labelled examples.

Regex patterns generate candidate spans, and checksum, layout, gazetteer and context labelers vote
on each. Expectation-maximisation estimates each labeler's reliability per kind from labeler
agreement across the corpus. The weighted votes then serve as soft labels for a logistic span
classifier, which also uses the span's shape and context features and makes the final decision.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, exp, length, lit, when

from nightledger.llm import label_model
from nightledger.llm.matches import SearchPattern, find_matches
from nightledger.llm.personal_kinds import KINDS, LABELER_PRIORS, votes
from nightledger.session import materialize

_CONTEXT_CHARACTERS = 32


class SpanModel(NamedTuple):
    """Fitted parameters for one kind. Weights are ordered as votes, then shape features."""

    reliabilities: dict[str, float]
    weights: list[float]


def find_personal_data(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Return one row per span of personal data in ``docs`` (doc_id, text).

    Returns ``document`` (see ``document_key``), ``kind``, ``start``, ``end`` (code points, end
    exclusive), the classifier's ``probability``, and ``sure``, which flags valid e-mail addresses, IP
    addresses, card numbers and phone numbers. These are always reported. Other candidates are
    reported if their probability is at least ``threshold`` and no ``sure`` span contains them.

    Null and empty texts have no spans, and texts are never truncated. Spans from identical rows are
    deduplicated, a null id is treated like any other id, and other columns are ignored. ``sure``
    spans of different kinds may overlap or share a start offset. With few candidates the labelers
    keep their prior reliabilities, and empty input produces no spans.
    """
    candidates = materialize(label_candidates(docs))
    models = train_span_models(candidates)
    probability_exprs = (
        when(col("kind") == kind, _predict_probability(model))
        for kind, model in models.items()
    )
    running_window = Window.partitionBy("document").orderBy("start")
    return (
        candidates.withColumn("probability", coalesce(*probability_exprs, lit(0.0)))
        .filter(col("sure") | (col("probability") >= threshold))
        .withColumn(
            "sure_until", F.max(when(col("sure"), col("end"))).over(running_window)
        )
        .filter("sure OR end > coalesce(sure_until, 0)")
        .select("document", "kind", "start", "end", "probability", "sure")
    )


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return every candidate span with its ``votes`` and ``shape`` features, dropping its text."""
    kind = col("kind")
    vote_exprs = (when(kind == name, votes(rules)) for name, rules in KINDS.items())
    is_standalone = kind.isin(
        [name for name, rules in KINDS.items() if rules.stands_alone]
    )
    is_valid = col("votes")[list(LABELER_PRIORS).index("valid")] > 0
    patterns = {
        name: SearchPattern(rules.pattern, rules.hint) for name, rules in KINDS.items()
    }
    return (
        find_matches(docs, patterns, _CONTEXT_CHARACTERS)
        .withColumns({"votes": coalesce(*vote_exprs), "shape": _shape_features()})
        .withColumn("sure", is_standalone & is_valid)
        .drop("match", "before", "after")
    )


def train_span_models(candidates: DataFrame) -> dict[str, SpanModel]:
    """Fit one model per kind present in the data, using all its candidates.

    Only counts by kind, votes and shape are collected to the driver. With five labelers and four
    binary features that is at most 3**5 * 2**4 rows per kind, regardless of corpus size.
    """
    feature_counts = sorted(
        candidates.groupBy("kind", "votes", "shape").count().collect()
    )
    models = {}
    for kind in sorted({row.kind for row in feature_counts}):
        rows = (row[1:] for row in feature_counts if row.kind == kind)
        vote_matrix, shape_matrix, counts = (
            np.array(column, dtype=float) for column in zip(*rows)
        )
        priors = np.array(list(LABELER_PRIORS.values()))
        reliabilities = label_model.estimate_reliabilities(vote_matrix, counts, priors)
        weights = label_model.fit_logistic(
            np.hstack([vote_matrix, shape_matrix]),
            label_model.compute_posteriors(vote_matrix, reliabilities),
            counts,
            anchor=np.pad(label_model.log_odds(priors), (0, shape_matrix.shape[1])),
        )
        models[kind] = SpanModel(
            dict(zip(LABELER_PRIORS, reliabilities.tolist())), weights.tolist()
        )
    return models


def _shape_features() -> Column:
    """Build an array of the intercept and the span's binary shape and context features."""
    features = (
        length("match") > 20,
        col("match").rlike(r"(.)\1{3}"),
        col("before").rlike(r"[:=]\s*\z"),
        col("after").rlike(r"^(?:[.,;\n]|\z)"),
    )
    return array(lit(1), *(feature.cast("int") for feature in features))


def _predict_probability(model: SpanModel) -> Column:
    features = concat("votes", "shape")
    logit = sum(features[i] * weight for i, weight in enumerate(model.weights))
    return F.round(1 / (1 + exp(-logit)), 6)
