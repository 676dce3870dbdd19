"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta
from decimal import Decimal

import pytest

from nightledger.plans import estimates
from nightledger.sources.parsing_sql import VALID_LINES
from tests.compare import to_row_multiset, run_sql
from tests.tables import make_transaction, write_tables


@pytest.fixture(params=["sample_dir", "tangled_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_transaction_column(data_dir, select_expr):
    return to_row_multiset(
        run_sql(data_dir, f"SELECT {select_expr} FROM fact_transactions")
    )


def test_active_card_estimates_are_within_five_percent(spark, data_dir):
    card_days = [
        pair
        for pair in read_transaction_column(
            data_dir, "transaction_date::DATE, card_num"
        )
        if None not in pair
    ]
    actual = estimates.approx_active_cards(spark, data_dir).collect()
    assert sorted(row.txn_day for row in actual) == sorted(
        {day for day, _ in card_days}
    )
    for row in actual:
        for days in estimates.TRAILING_DAYS:
            start, end = row.txn_day - timedelta(days=days - 1), row.txn_day
            exact_count = len({card for day, card in card_days if start <= day <= end})
            assert row[f"cards_{days}d"] == pytest.approx(exact_count, rel=0.05)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    rows = list(
        read_transaction_column(data_dir, "oper_type, oper_result, amount").elements()
    )
    actual = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in actual} == {
        row[:2] for row in rows if row[2] is not None
    }
    for group in actual:
        amounts = sorted(
            row[2] for row in rows if row[:2] == group[:2] and row[2] is not None
        )
        assert group.transactions == len(amounts)
        for name, quantile in estimates.QUANTILES.items():
            assert group[name] in amounts
            assert (
                bisect_left(amounts, group[name])
                <= (quantile + 0.001) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, group[name])
                >= (quantile - 0.001) * len(amounts) - 1
            )


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark, tmp_path):
    large_amount = "-9999999999999999.99"
    data_dir = write_tables(
        tmp_path, fact_transactions=[make_transaction("1", None, large_amount)]
    )
    assert estimates.approx_amount_quantiles(spark, data_dir).first().p99 == Decimal(
        large_amount
    )


def test_heavy_keys_include_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    card_counts = read_transaction_column(data_dir, "'card', card_num")
    terminal_counts = read_transaction_column(data_dir, "'terminal', terminal")
    counts = card_counts + terminal_counts
    total = card_counts.total()
    actual = {
        row[:2]: row[2]
        for row in estimates.approx_heavy_keys(spark, data_dir).collect()
    }
    heavy_keys = {
        key
        for key, count in counts.items()
        if key[1] is not None and count >= 0.005 * total
    }
    assert heavy_keys and heavy_keys <= actual.keys()
    for key, estimate in actual.items():
        assert key[1] is not None and counts[key] >= 0.004 * total
        assert abs(estimate - counts[key]) <= 0.001 * total


def test_known_id_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    existing_ids = {
        key for (key,) in read_transaction_column(data_dir, "transaction_id")
    }
    incoming_sql = (
        f"SELECT transaction_id FROM {VALID_LINES} WHERE transaction_id IS NOT NULL"
    )
    actual = estimates.approx_known_id_screen(spark, data_dir).collect()
    assert {row[:1]: row.good_lines for row in actual} == to_row_multiset(
        run_sql(data_dir, incoming_sql)
    )
    existing_id_flags = [
        row.maybe_known for row in actual if row.transaction_id in existing_ids
    ]
    new_id_flags = [
        row.maybe_known for row in actual if row.transaction_id not in existing_ids
    ]
    assert existing_id_flags and all(existing_id_flags)
    assert sum(new_id_flags) <= max(5, 0.01 * len(new_id_flags))
