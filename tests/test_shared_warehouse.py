"""Tests that jobs sharing a persistent warehouse work in any order and avoid reprocessing."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from nightledger import Warehouse
from nightledger.model import CARDS
from nightledger.operators.refresh import RepeatedKeyError
from nightledger.plans import (
    catch_up,
    estimates,
    fraud,
    loads,
    nightly,
    refreshes,
    repairs,
    syncs,
)
from nightledger.plans.drills import PlannedStop
from nightledger.plans.refreshes_sql import REPLAYED_TERMINALS
from nightledger.sources.snapshots import LateSnapshotWarning
from nightledger.streaming import alerts
from nightledger.streaming.runner import read_batch_state
from tests.compare import assert_matches_sql, assert_same_rows, to_row_multiset
from tests.small_bank import SMALL_BANK
from tests.tables import (
    append_table_file,
    make_df,
    make_sheet_rows,
    make_text_file_rows,
    write_tables,
)

SCENARIOS = []


def scenario(steps):
    """Register a test scenario to run concurrently with the others, using its own warehouse."""
    SCENARIOS.append(steps)
    return steps


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(tmp_path / "data", **SMALL_BANK)


@pytest.fixture
def warehouse(spark, tmp_path, data_dir) -> Warehouse:
    return Warehouse.create(spark, str(tmp_path / "ware house"), data_dir)


def collect_transaction_ids(df) -> list:
    return sorted((row.transaction_id for row in df.collect()), key=str)


@scenario
def catching_up_works_off_nights_of_which_a_file_is_loaded(spark, warehouse, data_dir):
    loads.load_blacklist(spark, warehouse)
    for _ in range(2):
        assert collect_transaction_ids(catch_up.nightly_catch_up(spark, warehouse)) == [
            "2",
            "2",
            "4",
            "6",
        ]
    assert collect_transaction_ids(warehouse.read("fact_transactions")) == list(
        "1234567"
    )
    assert warehouse.read("consumed_files").count() == 6


@scenario
def catching_up_judges_nights_of_which_all_files_are_loaded(spark, warehouse, data_dir):
    for job in (loads.load_blacklist, loads.load_transactions, syncs.sync_terminals):
        job(spark, warehouse)
    assert collect_transaction_ids(catch_up.nightly_catch_up(spark, warehouse)) == [
        "2",
        "2",
        "4",
        "6",
    ]
    assert collect_transaction_ids(warehouse.read("fact_transactions")) == list(
        "1234567"
    )


@scenario
def corrections_outlast_the_load_of_their_files(spark, warehouse, data_dir):
    initial_result = (
        loads.upsert_transaction_corrections(spark, warehouse).drop("outcome").toArrow()
    )
    loads.load_transactions(spark, warehouse)
    assert_same_rows(
        loads.upsert_transaction_corrections(spark, warehouse).drop("outcome"),
        initial_result,
    )

    append_table_file(
        data_dir,
        "inbox_lines",
        make_text_file_rows("transactions_03032024.txt", "7;;8;;;;"),
    )
    loads.load_transactions(spark, warehouse)
    updated_df = loads.upsert_transaction_corrections(spark, warehouse).filter(
        "outcome = 'updated'"
    )
    assert collect_transaction_ids(updated_df) == ["1", "6", "7"]
    assert warehouse.read("correction_rejects").count() == 1


@scenario
def totals_equal_the_facts_whether_files_are_loaded_first_or_not(
    spark, warehouse, data_dir
):
    initial_totals = loads.restate_daily_totals(spark, warehouse).toArrow()
    loads.load_transactions(spark, warehouse)
    assert_same_rows(loads.restate_daily_totals(spark, warehouse), initial_totals)

    line = "9;2024-02-10 11:00:00;1;;WITHDRAW;;"
    append_table_file(
        data_dir, "inbox_lines", make_text_file_rows("transactions_03032024.txt", line)
    )
    loads.load_transactions(spark, warehouse)
    restated_totals = to_row_multiset(
        loads.restate_daily_totals(spark, warehouse)
    ) - to_row_multiset(initial_totals)
    assert restated_totals == {(date(2024, 2, 10), "WITHDRAW", 2, 11, 1): 1}


@scenario
def a_night_reports_on_its_own_load_whatever_was_reported_before(
    spark, warehouse, data_dir
):
    initial_count = fraud.fraud_document_expiry(spark, warehouse).count()
    fraud.fraud_city_hop(spark, warehouse)
    report_df = nightly.nightly_run(spark, warehouse)
    assert_same_rows(report_df, nightly.nightly_run(spark, data_dir))
    assert_same_rows(
        fraud.fraud_city_hop(spark, warehouse), report_df.filter("event_type = '3'")
    )
    assert warehouse.read("fraud_report").count() == initial_count + report_df.count()


@scenario
def a_replay_resumes_at_the_night_in_which_it_stopped(spark, warehouse, data_dir):
    def crash_on_second_batch(step, table):
        if step.name.startswith("2024-03-02") and table == "load_marks":
            raise PlannedStop

    warehouse.before_write = crash_on_second_batch
    with pytest.raises(PlannedStop):
        refreshes.replay_terminal_snapshots(spark, warehouse)
    resumed_df = refreshes.replay_terminal_snapshots(spark, warehouse.root)
    assert_matches_sql(resumed_df, data_dir, REPLAYED_TERMINALS)


@scenario
def a_repeated_key_leaves_history_and_mark_untouched(spark, warehouse, data_dir):
    valid_df = warehouse.read("bank_cards")
    duplicates_df = make_df(
        spark, "bank_cards", SMALL_BANK["bank_cards"] + SMALL_BANK["bank_cards"][1:]
    )
    with warehouse.reading(bank_cards=duplicates_df), pytest.raises(
        RepeatedKeyError, match="CARDS.*C2"
    ):
        refreshes.refresh_cards(spark, warehouse)
    attempts_df = refreshes.refresh_from_exports(
        warehouse, CARDS, [duplicates_df, valid_df, duplicates_df]
    )
    assert sorted(map(tuple, attempts_df.collect())) == [
        ("CARDS", 1, True, 3, 1, 7, None),
        ("CARDS", 2, False, 2, 0, 13, SMALL_BANK["bank_cards"][1][-1]),
    ]


@scenario
def a_withdrawn_file_admits_what_it_blocked_and_stays_out(spark, warehouse, data_dir):
    loads.load_transactions(spark, warehouse)
    loads.restate_daily_totals(spark, warehouse)
    append_table_file(
        data_dir,
        "inbox_lines",
        make_text_file_rows("transactions_29022024.txt", "6;;9;;;;"),
    )
    changes_df = repairs.back_out_transaction_file(spark, warehouse, date(2024, 3, 1))
    assert to_row_multiset(
        changes_df.select("transaction_id", "amount", "rows_before", "rows_after")
    ) == {
        ("6", 5, 1, 0): 1,
        ("6", 9, 0, 1): 1,
    }
    facts = warehouse.read("fact_transactions").toArrow()
    assert repairs.back_out_transaction_file(
        spark, warehouse, date(2024, 3, 1)
    ).isEmpty()
    assert_same_rows(loads.load_transactions(spark, warehouse), facts)
    assert (
        loads.restate_daily_totals(spark, warehouse)
        .filter("txn_day = '2024-03-01'")
        .isEmpty()
    )


@scenario
def erasure_reaches_history_and_every_report_and_can_be_repeated(
    spark, warehouse, data_dir
):
    fraud.fraud_document_expiry(spark, warehouse)
    nightly.nightly_run(spark, warehouse)
    initial_count = warehouse.read("fraud_report").count()
    report_df = repairs.erase_departed_clients(spark, warehouse)
    assert (
        report_df.count() == initial_count
        and report_df.filter("passport = 'P3'").isEmpty()
    )
    assert nightly.nightly_run(spark, warehouse).filter("fio = '  '").count() == 17
    erased_rows = warehouse.read("clients_hist").filter("client_id = 3").collect()
    assert [row[1:8] for row in erased_rows] == [(None,) * 7] * 2
    assert_same_rows(repairs.erase_departed_clients(spark, warehouse), report_df)


@scenario
def summaries_take_in_new_loads_without_reading_old_facts(spark, warehouse, data_dir):
    estimates.approx_active_cards(spark, warehouse)
    estimates.approx_known_id_screen(spark, warehouse)
    loads.load_transactions(spark, warehouse)
    lines = [f"{transaction_id};;;;;;" for transaction_id in (1, 7, 99)]
    append_table_file(
        data_dir,
        "inbox_lines",
        make_text_file_rows("transactions_03032024.txt", *lines),
    )
    # Corrupt the Parquet file so that any job that rescans the old facts fails.
    Path(data_dir, "fact_transactions.parquet", "part-0.parquet").write_bytes(
        b"spoiled"
    )
    active_card_counts = estimates.approx_active_cards(spark, warehouse).collect()
    assert sorted(row[1:] for row in active_card_counts) == [
        (1, 1, 5),
        (1, 2, 5),
        (2, 2, 2),
        (3, 4, 4),
    ]
    screened_df = estimates.approx_known_id_screen(spark, warehouse)
    assert collect_transaction_ids(screened_df.filter("maybe_known")) == ["1", "7"]


@scenario
def a_filter_that_has_grown_too_full_is_built_anew(spark, warehouse, data_dir):
    estimates.approx_known_id_screen(spark, warehouse)
    lines = [f"{transaction_id};;;;;;" for transaction_id in range(100, 200)]
    append_table_file(
        data_dir,
        "inbox_lines",
        make_text_file_rows("transactions_03032024.txt", *lines),
    )
    loads.load_transactions(spark, warehouse)
    estimates.approx_known_id_screen(spark, warehouse)
    assert tuple(
        warehouse.read("known_id_filter").select("blocks", "keys").first()
    ) == (5, 107)


@scenario
def a_stream_recalls_a_day_without_reading_the_others(spark, warehouse, data_dir):
    alerts.stream_city_hop(spark, warehouse)
    state_df = read_batch_state(warehouse, "city_hop_operations", {date(2024, 2, 10)})
    assert collect_transaction_ids(state_df) == ["1", "3"]
    assert all("2024-02-10" in path for path in state_df.inputFiles())


@pytest.fixture(scope="class")
def outcomes(spark, side_by_side, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("shared")

    def run(steps):
        data_dir = write_tables(base_dir / steps.__name__ / "data", **SMALL_BANK)
        root = str(base_dir / steps.__name__ / "ware house")
        steps(spark, Warehouse.create(spark, root, data_dir), data_dir)

    return side_by_side(run)


class TestScenarios:
    @pytest.mark.parametrize("case", SCENARIOS, ids=lambda steps: steps.__name__)
    def test_scenario_passes(self, case, outcomes):
        outcomes[case].result()


def test_later_batches_evaluate_only_affected_cards(
    spark, warehouse, data_dir, monkeypatch
):
    blacklist_row = ("passport_blacklist_02032024.xlsx", 2, ["2024-01-01", "P2"])
    append_table_file(data_dir, "inbox_sheets", [blacklist_row])
    evaluated_ids = []
    original_all_findings = catch_up.all_findings

    def spy_all_findings(tables, transactions, holders):
        evaluated_ids.append(collect_transaction_ids(transactions))
        return original_all_findings(tables, transactions, holders)

    monkeypatch.setattr(catch_up, "all_findings", spy_all_findings)
    findings_df = catch_up.nightly_catch_up(spark, warehouse)
    assert evaluated_ids == [list("123456"), ["3", "7"]]
    assert collect_transaction_ids(
        findings_df.filter("report_dt = DATE '2024-03-02'")
    ) == ["3"]


def test_later_batches_share_one_fact_table_scan(
    spark, warehouse, data_dir, monkeypatch
):
    line = "9;2024-03-03 10:00:00;9,00;C2;PAYMENT;SUCCESS;T2"
    append_table_file(
        data_dir, "inbox_lines", make_text_file_rows("transactions_03032024.txt", line)
    )
    sheet_rows = [
        ("passport_blacklist_02032024.xlsx", 2, ["2024-01-01", "P2"]),
        *make_sheet_rows("passport_blacklist_03032024.xlsx"),
        *make_sheet_rows("terminals_03032024.xlsx", ["T2", "POS", "Уфа", "b"]),
    ]
    append_table_file(data_dir, "inbox_sheets", sheet_rows)
    tables_read = []
    original_read = catch_up.Step.read

    def spy_read(step, table, days=None):
        tables_read.append(table)
        return original_read(step, table, days)

    monkeypatch.setattr(catch_up.Step, "read", spy_read)
    findings_df = catch_up.nightly_catch_up(spark, warehouse)
    assert collect_transaction_ids(
        findings_df.filter("report_dt = DATE '2024-03-02'")
    ) == ["3"]
    assert collect_transaction_ids(
        findings_df.filter("report_dt = DATE '2024-03-03'")
    ) == ["9"]
    assert tables_read.count("fact_transactions") == 1


@pytest.mark.parametrize(
    "job", [syncs.sync_terminals, refreshes.replay_terminal_snapshots]
)
def test_late_snapshot_is_quarantined_without_blocking_newer_snapshots(
    spark, warehouse, data_dir, job
):
    job(spark, warehouse)
    append_table_file(
        data_dir,
        "inbox_sheets",
        make_sheet_rows("terminals_29022024.xlsx", ["T2", "POS", "old"]),
    )
    append_table_file(
        data_dir,
        "inbox_sheets",
        make_sheet_rows("terminals_03032024.xlsx", ["T2", "POS", "new"]),
    )
    with pytest.warns(LateSnapshotWarning, match="terminals_29022024.xlsx"):
        cities = {row.terminal_city for row in job(spark, warehouse).collect()}
    assert "new" in cities and "old" not in cities
    assert (
        warehouse.read("terminals_hist")
        .filter("effective_to < effective_from")
        .isEmpty()
    )
    assert warehouse.read("quarantine").filter("reason = 'late_snapshot'").count() == 2
