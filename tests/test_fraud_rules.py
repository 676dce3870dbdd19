"""Boundary tests for the fraud rules, with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from nightledger.plans import desk, fraud, patterns
from tests.compare import to_row_multiset
from tests.tables import OPEN_END, parse_timestamp, make_transaction, write_tables

ALWAYS_VALID = (parse_timestamp("2020-01-01"), OPEN_END, "N")


@pytest.fixture
def bank(tmp_path):
    """Return a function that writes the given transactions alongside fixed reference data.

    On 10 February, card C1's passport expires, C2's is blacklisted, and C3's account expires.
    """
    expiry_date = parse_timestamp("2024-02-10")

    def write_dataset(*transactions):
        return write_tables(
            tmp_path,
            fact_transactions=transactions,
            cards_hist=[
                (f"C{number} ", f"A{number}", *ALWAYS_VALID) for number in (1, 2, 3)
            ],
            accounts_hist=[
                ("A1", None, 1, *ALWAYS_VALID),
                ("A2", None, 2, *ALWAYS_VALID),
                ("A3", expiry_date, 404, *ALWAYS_VALID),
            ],
            clients_hist=[
                (1, "Зорин", "Ян", None, None, "P1", expiry_date, "+1", *ALWAYS_VALID),
                (2, None, "Яна", "Ильинична", None, "P2", None, "+2", *ALWAYS_VALID),
            ],
            terminals_hist=[
                ("T1", "ATM", "Омск", None, *ALWAYS_VALID),
                ("T2", "ATM", "Тверь", None, *ALWAYS_VALID),
                (
                    "T3",
                    "ATM",
                    "Омск",
                    None,
                    parse_timestamp("2019-01-01"),
                    parse_timestamp("2019-12-31"),
                    "N",
                ),
                ("T3", "POS", "Омск", None, *ALWAYS_VALID),
            ],
            fact_blacklist=[
                ("P2", date(2024, 2, 10)),
                ("P2", None),
                (None, date(2020, 1, 1)),
            ],
        )

    return write_dataset


def test_document_rules_at_expiry_boundary(spark, bank):
    times = ["2024-02-09 23:59:59", "2024-02-10", "2024-02-10 00:00:01", "2024-02-11"]
    data_dir = bank(
        *(
            make_transaction("1", time, card=card)
            for card in ("C1", "C2", "C3")
            for time in times
        )
    )
    nightly_df = fraud.fraud_document_expiry(spark, data_dir).select(
        "fio", "event_type", "event_dt"
    )
    assert sorted(to_row_multiset(nightly_df).elements()) == sorted(
        [("Зорин Ян ", "1", parse_timestamp(time)) for time in times[2:]]
        + [(" Яна Ильинична", "1", parse_timestamp(time)) for time in times]
        + [("  ", "2", parse_timestamp(time)) for time in times[2:]]
    )
    as_of_df = fraud.fraud_documents_as_of(spark, data_dir)
    as_of_df = as_of_df.select("card_num", "event_type", "event_dt")
    assert sorted(to_row_multiset(as_of_df).elements()) == [
        ("C1", "1", parse_timestamp(times[3])),
        *(("C2", "1", parse_timestamp(time)) for time in times[1:]),
        ("C3", "2", parse_timestamp(times[3])),
    ]


def test_terminal_versions_duplicate_nightly_findings_even_with_null_timestamp(
    spark, bank
):
    data_dir = bank(make_transaction("1", None, card="C2", terminal="T3"))
    report_df = fraud.fraud_document_expiry(spark, data_dir)
    assert to_row_multiset(report_df.select("event_dt", "passport")) == {
        (None, "P2"): 2
    }


def test_nightly_city_hop_uses_next_transaction_and_as_of_uses_previous(spark, bank):
    data_dir = bank(
        make_transaction("1", "2024-01-01 10:00", terminal="T1"),
        make_transaction("2", "2024-01-02 09:59:59", terminal="T2"),
        make_transaction("3", "2024-01-03 09:59:59", terminal="T1"),
        make_transaction("4", "2024-01-03 11:00", terminal="T2", kind="PAYMENT"),
        make_transaction("5", "2024-01-03 12:00", terminal="T1", kind=None),
        make_transaction("6", "2024-01-03 13:00", terminal="T2"),
    )
    nightly_df = fraud.fraud_city_hop(spark, data_dir).select("event_dt")
    assert to_row_multiset(nightly_df) == {(parse_timestamp("2024-01-03 09:59:59"),): 1}
    as_of_df = fraud.fraud_city_hop_as_of(spark, data_dir).select(
        "transaction_id", "seconds_since"
    )
    assert to_row_multiset(as_of_df) == {("2", 86_399): 1, ("6", 3_600): 1}


def test_fraud_case_stays_open_across_gap_of_exactly_72_hours(spark, bank):
    times = ["2024-02-11", "2024-02-14", "2024-02-17 00:00:01"]
    cases_df = desk.fraud_cases(
        spark, bank(*(make_transaction("1", time) for time in times))
    )
    assert set(to_row_multiset(cases_df.select("opened_at", "findings"))) == {
        (parse_timestamp(times[0]), 2),
        (parse_timestamp(times[2]), 1),
    }


def test_amount_guessing_requires_three_decreasing_rejected_amounts_within_20_minutes(
    spark, bank
):
    def make_attempts(card, success_at, amounts=("4", "3", "2", "1")):
        times = ["2024-01-01 23:50", "2024-01-01 23:59", "2024-01-02 00:01", success_at]
        results = ["REJECT"] * 3 + ["SUCCESS"]
        attempts = zip(times, amounts, results)
        return [
            make_transaction("1", time, amount, card, result=result)
            for time, amount, result in attempts
        ]

    data_dir = bank(
        *make_attempts("in time", "2024-01-02 00:10") * 2,
        *make_attempts("too slow", "2024-01-02 00:10:01"),
        *make_attempts("not falling", "2024-01-02 00:02", ("4", "3", "3", "1")),
        *make_attempts("interrupted", "2024-01-02 00:02"),
        make_transaction(
            "2", "2024-01-02 00:00", "2.50", "interrupted", result="TIMEOUT"
        ),
    )
    findings_df = patterns.fraud_amount_guessing(spark, data_dir)
    assert to_row_multiset(findings_df.select("card_num", "first_amount")) == {
        ("in time", 4): 1
    }


def test_velocity_window_spans_midnight_and_excludes_lower_bound(spark, bank):
    def make_burst(card, last_time):
        times = [f"2024-01-01 23:{minute}" for minute in range(30, 39)] + [last_time]
        return [make_transaction("1", time, card=card) for time in times]

    data_dir = bank(
        *make_burst("fast", "2024-01-02 00:29:59"),
        *make_burst("slow", "2024-01-02 00:30") * 2,
    )
    assert to_row_multiset(patterns.card_velocity_alerts(spark, data_dir)) == {
        ("fast", date(2024, 1, 2), 10, parse_timestamp("2024-01-02 00:29:59"), 1): 1
    }
