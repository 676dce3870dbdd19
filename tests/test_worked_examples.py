"""Check job output on the small bank dataset against rows derived by hand from each job's spec."""

from __future__ import annotations

from datetime import datetime

import pytest

from nightledger.plans import (
    audits,
    desk,
    drills,
    fraud,
    intake,
    loads,
    nightly,
    patterns,
    point_in_time,
    refreshes,
    repairs,
)
from tests.small_bank import ALWAYS_VALID, LONG_AGO, SMALL_BANK
from tests.tables import make_transaction, write_tables

# One line per row. A dash means null; zero seconds, midnight and surrounding whitespace are omitted.
EXPECTED = {
    drills.inbox_consume_once: """
        transactions_01032024.txt | 2024-03-01 | 1 | 4
        terminals_01032024.xlsx | 2024-03-01 | 1 | 2
        passport_blacklist_01032024.xlsx | 2024-03-01 | 1 | 1
        transactions_02032024.txt | 2024-03-02 | 2 | 2
        terminals_02032024.xlsx | 2024-03-02 | 2 | 2
        passport_blacklist_02032024.xlsx | 2024-03-02 | 2 | 0""",
    intake.inbox_file_catalog: """
        transactions_01032024.txt | recognised | transactions | 2024-03-01 | True | 4
        terminals_01032024.xlsx | recognised | terminals | 2024-03-01 | True | 2
        passport_blacklist_01032024.xlsx | recognised | passport_blacklist | 2024-03-01 | True | 1
        transactions_02032024.txt | recognised | transactions | 2024-03-02 | True | 2
        terminals_02032024.xlsx | recognised | terminals | 2024-03-02 | True | 2
        passport_blacklist_02032024.xlsx | recognised | passport_blacklist | 2024-03-02 | True | 0
        archive/transactions_29022024.txt | in_folder | - | - | - | 1
        terminals_30022024.xlsx | unknown | - | - | - | 1""",
    intake.terminal_snapshot_diff: """
        2024-03-02 | T1 | removed | ATM | - | Омск | - | a | -
        2024-03-02 | T3 | added | - | ATM | - | - | - | -""",
    intake.load_control_totals: """
        2024-03-01 | 3 | 1 | 1 | 1 | 5.00
        2024-03-02 | 2 | 0 | 1 | 1 | 7.00""",
    intake.late_arrival_profile: """
        2024-03-01 | 0 | 1 | 5.00
        2024-03-02 | 3 | 1 | 7.00""",
    intake.resent_transaction_conflicts: """
        1 | 2 | 2 | amount
        6 | 2 | 2 | oper_result,terminal""",
    loads.upsert_transaction_corrections: """
        1 | 2024-02-10 10:00 | 11.00 | C1 | WITHDRAW | SUCCESS | T1 | updated
        2 | 2024-02-11 09:00 | 20.00 | C1 | WITHDRAW | SUCCESS | T2 | kept
        3 | 2024-02-10 12:00 | 30.00 | C2 | PAYMENT | SUCCESS | T1 | kept
        4 | 2024-02-11 12:00 | 40.00 | C3 | DEPOSIT | REJECT | T2 | kept
        5 | 2024-02-11 13:00 | - | C4 | payment | SUCCESS | T9 | kept
        6 | 2024-03-01 10:00 | 5.00 | C1 | PAYMENT | REJECT | T2 | inserted
        7 | 2024-02-28 10:00 | 7.00 | C9 | PAYMENT | SUCCESS | T1 | inserted""",
    refreshes.refresh_preview: """
        terminals_hist | T2 | closed_by_change | 1
        terminals_hist | T2 | new_version | 1
        clients_hist | 1 | closed_by_deletion | 1
        clients_hist | 1 | deletion_marker | 2
        clients_hist | 2 | closed_by_change | 1
        clients_hist | 2 | new_version | 1
        clients_hist | 3 | closed_by_deletion | 1
        clients_hist | 3 | deletion_marker | 1
        accounts_hist | A1 | closed_by_deletion | 1
        accounts_hist | A1 | deletion_marker | 1
        accounts_hist | A2 | closed_by_deletion | 1
        accounts_hist | A2 | deletion_marker | 1
        accounts_hist | A3 | closed_by_deletion | 1
        accounts_hist | A3 | deletion_marker | 1
        accounts_hist | A5 | first_version | 1
        cards_hist | C2 | closed_by_change | 1
        cards_hist | C2 | new_version | 2
        cards_hist | C3 | closed_by_deletion | 1
        cards_hist | C3 | deletion_marker | 1
        cards_hist | C4 | deletion_marker | 3""",
    refreshes.replay_terminal_snapshots: """
        T1 | ATM | Омск | a | 2023-01-01 | 2024-03-03 00:46:59 | N
        T1 | ATM | Омск | a | 2024-03-03 00:47 | 9999-12-31 00:00:00 | Y
        T2 | POS | Тверь | b | 2023-01-01 | 2024-02-29 23:59:59 | N
        T2 | POS | Уфа | b | 2024-03-01 | 9999-12-31 00:00:00 | N
        T2 | POS | Уфа | b | 2024-03-02 | 9999-12-31 00:00:00 | N
        T3 | ATM | nan | - | 2024-03-02 | 9999-12-31 00:00:00 | N""",
    refreshes.extract_source_deltas: """
        CLIENTS | 2 | 2024-03-01 10:00 | False
        ACCOUNTS | A5 | 2024-03-01 11:00 | True
        CARDS | C1 | 2023-01-01 | False
        CARDS | C2 | 2024-03-01 12:00 | False""",
    point_in_time.card_ownership_timeline: """
        C1 | 1 | 2023-01-01 | 9999-12-31 00:00:00
        C2 | 2 | 2023-01-01 | 9999-12-31 00:00:00
        C3 | 3 | 2023-01-01 | 9999-12-31 00:00:00""",
    point_in_time.turnover_rollup: """
        3 | 2024-02-01 | Омск | WITHDRAW | 1 | 1 | 10.00
        3 | 2024-02-01 | Омск | PAYMENT | 1 | 1 | 30.00
        3 | 2024-02-01 | Тверь | WITHDRAW | 1 | 1 | 20.00
        3 | 2024-02-01 | - | payment | 1 | 1 | 0.00
        2 | 2024-02-01 | Омск | - | 2 | 2 | 40.00
        2 | 2024-02-01 | Тверь | - | 1 | 1 | 20.00
        2 | 2024-02-01 | - | - | 1 | 1 | 0.00
        1 | 2024-02-01 | - | - | 4 | 3 | 60.00
        0 | - | - | - | 4 | 3 | 60.00""",
    audits.source_change_audit: """
        CLIENTS | 2 | patronymic | from_null | True
        CLIENTS | 2 | phone | to_null | False
        CARDS | C2 | account | changed | True""",
    audits.source_key_reconciliation: """
        CLIENTS | 1 | false_delete
        CLIENTS | 3 | deleted
        ACCOUNTS | A1 | false_delete
        ACCOUNTS | A2 | false_delete
        ACCOUNTS | A3 | deleted
        ACCOUNTS | A5 | never_loaded
        CARDS | C3 | deleted
        CARDS | C4 | not_reopened""",
    audits.history_integrity_audit: "cards_hist | C4 | 2 | 1 | 0 | 1 | 1",
    audits.orphan_references: """
        transaction_terminal | T9 | 1
        card_account | A9 | 3""",
    audits.join_fanout_audit: """
        1 | 1 | 1
        2 | 3 | 6
        3 | 1 | 3""",
    audits.fact_quality_by_day: """
        2024-02-10 | 2 | 0 | 0 | 0 | 0 | 0 | 0 | 0
        2024-02-11 | 3 | 0 | 0 | 0 | 0 | 1 | 1 | 0""",
    audits.blacklist_near_misses: "2 | P2 | p-2 | -",
    fraud.fraud_report_increment: """
        2024-03-01 10:00 | P1 | Зорин Ян Ильич | +1 | 1 | 1
        2024-03-01 10:00 | P1 | Зорин Ян Ильич | +2 | 1 | 1
        2024-02-11 12:00 | P3 | Ушла Яна | +4 | 1 | 1""",
    desk.fraud_daily_summary: """
        2024-02-11 | 1 | 1 | 1 | 1 | 20.00
        2024-02-11 | 2 | 1 | 1 | 1 | 40.00
        2024-02-11 | 3 | 1 | 1 | 1 | 20.00""",
    desk.fraud_rule_comparison: """
        1 | none | 2 | 4
        1 | 1 | 1 | 2
        2 | 2 | 1 | 1
        none | none | 1 | 0""",
    desk.terminal_fraud_ranking: "Тверь | 1 | T2 | 2 | 2 | 1.0",
    desk.city_hop_routes: "Омск | Тверь | 1 | 1 | 82800 | 82800.0 | 0",
    desk.blacklist_exposure: "1 | P1 | 2024-02-11 | 1 | 1 | 1 | 20.00",
    desk.expiring_documents: "C1 | account | 1 | 2024-03-15 | 2",
    patterns.use_after_deletion: "card | C4 | 1 | 2024-02-11 13:00 | 2024-02-11 13:00 | 0.00",
    patterns.cash_out_after_phone_change: "1 | 2024-02-10 | +1 | +2 | 2 | 30.00",
    repairs.back_out_transaction_file: """
        7 | 2024-02-28 10:00 | 7.00 | C9 | PAYMENT | SUCCESS | T1 | 1 | 0""",
    repairs.erase_departed_clients: """
        2024-02-10 10:00 | P1 | Зорин Ян Ильич | +1 | 1 | 2024-03-01
        2024-02-10 10:00 | P1 | Зорин Ян Ильич | +2 | 1 | 2024-03-01
        2024-02-11 09:00 | P1 | Зорин Ян Ильич | +1 | 1 | 2024-03-01
        2024-02-11 09:00 | P1 | Зорин Ян Ильич | +2 | 1 | 2024-03-01
        2024-02-10 12:00 | P2 | Горин Лев | +3 | 1 | 2024-03-01
        2024-02-10 12:00 | P2 | Горин Лев | +3 | 1 | 2024-03-01
        2024-02-11 12:00 | - |  | - | 2 | 2024-03-01""",
    # The second run stages nothing, so card, account and client rows all double, giving an 8x join
    # fan-out. T1 also goes from one row to two, and T2 from two to three.
    nightly.nightly_second_run: """
        2024-02-10 10:00 | P1 | Зорин Ян Ильич | +1 | 1 | 2024-03-01 | 4
        2024-02-10 10:00 | P1 | Зорин Ян Ильич | +2 | 1 | 2024-03-01 | 4
        2024-02-11 09:00 | P1 | Зорин Ян Ильич | +1 | 1 | 2024-03-01 | 8
        2024-02-11 09:00 | P1 | Зорин Ян Ильич | +2 | 1 | 2024-03-01 | 8
        2024-03-01 10:00 | P1 | Зорин Ян Ильич | +1 | 1 | 2024-03-01 | 4
        2024-03-01 10:00 | P1 | Зорин Ян Ильич | +2 | 1 | 2024-03-01 | 4
        2024-02-10 12:00 | P2 | Горин Лев | +3 | 1 | 2024-03-01 | 6
        2024-02-10 12:00 | P2 | Горин Лев Ильич | - | 1 | 2024-03-01 | 6
        2024-02-11 12:00 | P3 | Ушла Яна | +4 | 1 | 2024-03-01 | 16
        2024-02-11 09:00 | P1 | Зорин Ян Ильич | +1 | 3 | 2024-03-01 | 2
        2024-02-11 12:00 | P3 | Ушла Яна | +4 | 3 | 2024-03-01 | 1
        2024-02-10 10:00 | P1 | Зорин Ян Ильич | +1 | 1 | 2024-03-02 | 64
        2024-02-10 10:00 | P1 | Зорин Ян Ильич | +2 | 1 | 2024-03-02 | 64
        2024-02-11 09:00 | P1 | Зорин Ян Ильич | +1 | 1 | 2024-03-02 | 96
        2024-02-11 09:00 | P1 | Зорин Ян Ильич | +2 | 1 | 2024-03-02 | 96
        2024-03-01 10:00 | P1 | Зорин Ян Ильич | +1 | 1 | 2024-03-02 | 64
        2024-03-01 10:00 | P1 | Зорин Ян Ильич | +2 | 1 | 2024-03-02 | 64
        2024-02-10 12:00 | P2 | Горин Лев | +3 | 1 | 2024-03-02 | 96
        2024-02-10 12:00 | P2 | Горин Лев Ильич | - | 1 | 2024-03-02 | 96
        2024-02-11 12:00 | P3 | Ушла Яна | +4 | 1 | 2024-03-02 | 192
        2024-02-11 09:00 | P1 | Зорин Ян Ильич | +1 | 3 | 2024-03-02 | 2
        2024-02-11 12:00 | P3 | Ушла Яна | +4 | 3 | 2024-03-02 | 1""",
}


def printed(value) -> str:
    if isinstance(value, datetime):
        return str(value).removesuffix(":00").removesuffix(" 00:00")
    return "-" if value is None else str(value).strip()


@pytest.fixture(scope="class")
def on_the_small_bank(spark, side_by_side, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("small"), **SMALL_BANK)
    return side_by_side(lambda job: job(spark, data_dir).collect())


class TestOnTheSmallBank:
    @pytest.mark.parametrize("case", EXPECTED, ids=lambda job: job.__name__)
    def test_returns_expected_rows(self, case, on_the_small_bank):
        actual_rows = [
            " | ".join(map(printed, row)) for row in on_the_small_bank[case].result()
        ]
        assert sorted(actual_rows) == sorted(
            map(str.strip, EXPECTED[case].strip().splitlines())
        )


def test_skimming_terminal_ranks_first_and_busy_online_terminal_is_excluded(
    spark, tmp_path
):
    shops = [f"shop {i}" for i in range(4)]
    city_by_terminal = dict.fromkeys([*shops, "copier"], "Омск") | {
        "online": "Москва",
        "far": "Уфа",
    }
    transactions = []
    for card in range(60):
        shop = shops[card % 4]
        transactions += [
            (card, "02 10:00", "WITHDRAW", shop),
            (card, "20 10:00", "PAYMENT", "online"),
        ]
        if card < 8:
            transactions += [
                (card, "04 10:00", "WITHDRAW", "copier"),
                (card, "06 10:00", "PAYMENT", shop),
            ]
            transactions.append((card, "06 11:00", "WITHDRAW", "far"))
        elif card < 50:
            # An online payment followed by a home-city withdrawal is a city hop, but not fraud.
            transactions.append((card, "20 11:00", "WITHDRAW", shop))
    data_dir = write_tables(
        tmp_path,
        terminals_hist=[
            (terminal, "POS", city, None, *ALWAYS_VALID)
            for terminal, city in city_by_terminal.items()
        ],
        fact_transactions=[
            make_transaction(
                None,
                f"2024-01-{day_time}",
                card=str(card),
                kind=oper_type,
                terminal=terminal,
            )
            for card, day_time, oper_type, terminal in transactions
        ],
    )
    scores = patterns.common_points_of_use(spark, data_dir).collect()
    assert [row.terminal for row in scores if row.excess > 2] == ["copier"]
    assert "online" not in {row.terminal for row in scores}


def test_repair_keeps_real_deletions_and_backfills_changes_missed_by_watermark(
    spark, tmp_path
):
    # A1 moves to client 2 without a new update timestamp, and A2 is unchanged.
    # A3 was deleted from the source before the first nightly run, and A5 after it.
    next_accounts = [("A1", None, 2, LONG_AGO, None), SMALL_BANK["bank_accounts"][1]]
    data_dir = write_tables(tmp_path, **SMALL_BANK, bank_accounts_next=next_accounts)
    repaired_df = repairs.repair_false_deletions(spark, data_dir).filter(
        "history = 'accounts_hist'"
    )
    actual_df = repaired_df.select(
        "account", "client", "effective_from", "effective_to", "deleted_flg"
    )
    assert sorted(" | ".join(map(printed, row)) for row in actual_df.collect()) == [
        "A1 | 1 | 2023-01-01 | 2024-03-03 00:46:59 | N",
        "A1 | 2 | 2024-03-03 00:47 | 9999-12-31 00:00:00 | N",
        "A2 | 2 | 2023-01-01 | 9999-12-31 00:00:00 | N",
        "A3 | 3 | 2023-01-01 | 2024-03-02 00:46:59 | N",
        "A3 | 3 | 2024-03-02 00:47 | 9999-12-31 00:00:00 | Y",
        "A5 | 2 | 2024-03-01 11:00 | 2024-03-03 00:46:59 | N",
        "A5 | 2 | 2024-03-03 00:47 | 9999-12-31 00:00:00 | Y",
    ]
