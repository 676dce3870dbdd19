"""Tests for model quality on holdout data and for leakage of that data into training."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from nightledger.plans import models, models_sql
from tests.compare import to_row_multiset, run_sql
from tests.tables import make_transaction, write_tables
from tests.tangled_bank import generate_random_bank


def test_decline_model_outperforms_base_rate(spark, sample_dir):
    scored = models.decline_model(spark, sample_dir).toArrow().to_pandas()
    labels = scored.rejected
    predictions = scored.reject_probability
    auc = (predictions.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()

    def log_loss(probability):
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    assert len(scored) > 5000 and auc >= 0.72
    assert log_loss(predictions) < log_loss(labels.mean())


def test_holdout_labels_do_not_leak_into_decline_model(spark, tangled_dir, tmp_path):
    opposite_label = {"SUCCESS": "REJECT", "REJECT": "SUCCESS"}
    facts = generate_random_bank(seed=1)["fact_transactions"]
    holdout = [
        row for row in facts if row[1] and row[1] >= models.DEFAULT_DECLINE_CUTOFF
    ]
    flipped = [
        (*row[:5], opposite_label.get(row[5]), row[6]) if row in holdout else row
        for row in facts
    ]

    def predict_probabilities(data_dir):
        scored = models.decline_model(spark, data_dir).collect()
        return sorted(row.reject_probability for row in scored)

    original = predict_probabilities(tangled_dir)
    assert len(original) == sum(row[5] in opposite_label for row in holdout)
    assert 0 <= original[0] < original[-1] <= 1
    flipped_dir = write_tables(tmp_path, fact_transactions=flipped)
    assert predict_probabilities(flipped_dir) == pytest.approx(original)


def test_single_class_training_data_yields_constant_probability(spark, tmp_path):
    rows = [
        make_transaction("1", "2024-01-01"),
        make_transaction("2", "2024-02-20", result="REJECT"),
    ]
    scored_df = models.decline_model(
        spark, write_tables(tmp_path, fact_transactions=rows)
    )
    assert to_row_multiset(scored_df.select("rejected", "reject_probability")) == {
        (True, 0.5): 1
    }


def test_card_segments_are_compact_and_converged(spark, sample_dir):
    cards = models.card_segments(spark, sample_dir).toArrow().to_pandas()
    cards = cards.set_index("card_num").sort_index()
    features = cards.drop(columns="segment")
    expected = run_sql(sample_dir, models_sql.CARD_FEATURES).to_pandas()
    pd.testing.assert_frame_equal(features, expected.set_index("card_num").sort_index())

    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(cards.segment).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == cards.segment).mean() >= 0.95
    assert (
        sq_distances[range(len(cards)), cards.segment].sum()
        <= 0.5 * (scaled**2).to_numpy().sum()
    )


@pytest.mark.parametrize("amounts", [[], ["1"], ["1", "1", "500"]])
def test_fewer_cards_than_segments(spark, tmp_path, amounts):
    rows = [
        make_transaction("1", "2024-01-01", amount, f"C{n}")
        for n, amount in enumerate(amounts)
    ]
    cards = models.card_segments(
        spark, write_tables(tmp_path, fact_transactions=rows)
    ).collect()
    assert len(cards) == len(amounts)
    assert len({card.segment for card in cards}) == len(set(amounts))


def test_forecast_outperforms_mean_baseline(spark, sample_dir):
    start, cutoff = models.DEFAULT_TRAINING_PERIOD
    times = run_sql(
        sample_dir, "SELECT transaction_date FROM fact_transactions"
    ).to_pandas()
    counts = times.transaction_date.dt.floor("h").value_counts()
    baseline = counts.reindex(
        pd.date_range(start, cutoff, freq="h")[:-1], fill_value=0
    ).mean()
    actual = counts.reindex(pd.date_range(cutoff, periods=168, freq="h"), fill_value=0)

    result = models.hourly_volume_forecast(spark, sample_dir).toArrow().to_pandas()
    assert dict(zip(result.hour_start, result.actual)) == actual.to_dict()
    assert (result.forecast - result.actual).abs().mean() <= 0.6 * (
        actual - baseline
    ).abs().mean()


def test_forecast_ignores_rows_outside_training_period(spark, tmp_path):
    rows = [
        make_transaction("1", time)
        for time in ("2023-12-31 23:59:59", "2024-02-23", None)
    ]
    forecast_df = models.hourly_volume_forecast(
        spark, write_tables(tmp_path, fact_transactions=rows)
    )
    assert to_row_multiset(forecast_df.select("actual", "forecast")) == {
        (0, 0.0): 167,
        (1, 0.0): 1,
    }


def test_injected_outliers_get_highest_anomaly_scores(spark, sample_dir, tmp_path):
    def read_rows(table):
        return list(to_row_multiset(run_sql(sample_dir, f"FROM {table}")).elements())

    validity = read_rows(
        "terminals_hist ORDER BY effective_to DESC, effective_from LIMIT 1"
    )[0][4:6]
    terminals = [
        (name, "ATM", name, None, *validity, "N") for name in ("T1", "far away")
    ]
    baseline = [
        make_transaction("usual", f"2024-01-{day} 13:00", f"5{day}")
        for day in range(10, 30)
    ]
    outliers = [
        make_transaction("amount_score", "2024-02-01 13:00", "90000"),
        make_transaction("hour_score", "2024-02-02 03:00", "520"),
        make_transaction("city_score", "2024-02-03 13:00", "520", terminal="far away"),
    ]
    facts = read_rows("fact_transactions") + baseline + outliers
    data_dir = write_tables(
        tmp_path,
        fact_transactions=facts,
        terminals_hist=read_rows("terminals_hist") + terminals,
    )
    scores = models.transaction_anomaly_scores(spark, data_dir).toArrow().to_pandas()
    assert len(scores) == len(facts) and scores.anomaly_score.between(0, 1000).all()
    card_scores = scores[scores.card_num == "C1"].set_index("transaction_id")
    assert set(card_scores.anomaly_score.nlargest(3).index) == {
        row[0] for row in outliers
    }
    for component, *_ in outliers:
        assert card_scores[component].idxmax() == component
        assert card_scores.anomaly_score[component] > scores.anomaly_score.quantile(0.9)
