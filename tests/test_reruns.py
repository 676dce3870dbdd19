"""Tests that jobs handle restarts, reruns and late files without losing or duplicating rows."""

from __future__ import annotations

from datetime import date

import pytest

from nightledger import Warehouse
from nightledger.plans import (
    catch_up,
    catch_up_sql,
    fraud,
    loads,
    nightly,
    refreshes,
    syncs,
)
from nightledger.plans.drills import PlannedStop, nightly_restart
from nightledger.plans.nightly_sql import tables_after_night
from nightledger.plans.refreshes_sql import ADVANCED_WATERMARKS
from nightledger.sources.inbox import FILE_KINDS, MissingFilesError
from nightledger.sources.parsing_sql import build_cte_query
from tests.compare import assert_matches_sql, assert_same_rows, to_row_multiset
from tests.tables import (
    OPEN_END,
    parse_timestamp,
    append_table_file,
    make_df,
    make_sheet_rows,
    make_text_file_rows,
    make_transaction,
    write_tables,
)

NIGHT = date(2024, 3, 1)
NEXT_NIGHT = date(2024, 3, 2)

IDEMPOTENT_JOBS = [
    loads.load_blacklist,
    loads.load_transactions,
    loads.restate_daily_totals,
    refreshes.refresh_cards,
    refreshes.upsert_load_marks,
    syncs.sync_clients,
    syncs.sync_terminals,
    fraud.fraud_city_hop,
    fraud.fraud_report_append,
]


@pytest.fixture(scope="class")
def run_twice(spark, side_by_side, tangled_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("twice")

    def run(job):
        root = Warehouse.create(spark, str(base_dir / job.__name__), tangled_dir).root
        return [job(spark, root).toArrow() for _ in range(2)]

    return side_by_side(run)


class TestSecondRun:
    @pytest.mark.parametrize("case", IDEMPOTENT_JOBS, ids=lambda job: job.__name__)
    def test_job_is_idempotent(self, case, run_twice):
        first_result, second_result = run_twice[case].result()
        assert_same_rows(second_result, first_result)


@pytest.mark.parametrize("job", [nightly.nightly_run, refreshes.refresh_terminals])
def test_missing_file_fails_run_before_any_write(spark, tangled_dir, tmp_path, job):
    root = Warehouse.create(spark, str(tmp_path), tangled_dir).root
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(MissingFilesError, match="terminals_03032024.xlsx"):
        job(spark, root, date(2024, 3, 3))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_restarted_nightly_run_matches_uninterrupted_run(spark, sample_dir, tmp_path):
    root = Warehouse.create(spark, str(tmp_path), sample_dir).root
    nightly_restart(spark, root)
    assert len(list((tmp_path / "accounts_hist").iterdir())) == 2
    assert len(list((tmp_path / "terminals_hist").iterdir())) == 1

    warehouse = Warehouse.open(spark, root)
    expected_ctes = tables_after_night() | {"new_load_marks": ADVANCED_WATERMARKS}
    for table in expected_ctes:
        actual_df = warehouse.read(table.removeprefix("new_"))
        assert_matches_sql(
            actual_df, sample_dir, build_cte_query(expected_ctes, f"FROM {table}")
        )
    consumed_files = {(kind.file_name(NIGHT), NIGHT): 1 for kind in FILE_KINDS}
    assert to_row_multiset(warehouse.read("consumed_files")) == consumed_files
    quarantined_files = {
        row.file_name for row in warehouse.read("quarantine").collect()
    }
    assert quarantined_files and quarantined_files <= {
        name for name, _ in consumed_files
    }


def test_watermarks_and_histories_persist_across_nightly_runs(spark, tmp_path):
    file_names = [
        [kind.file_name(batch_date) for kind in FILE_KINDS]
        for batch_date in (NIGHT, NEXT_NIGHT)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        inbox_lines=[
            line
            for name, *_ in file_names
            for line in make_text_file_rows(name, "1;;;;;;")
        ],
        inbox_sheets=[
            row
            for _, *sheet_files in file_names
            for name in sheet_files
            for row in make_sheet_rows(name)
        ],
    )
    warehouse = Warehouse.create(
        spark, str(tmp_path / "warehouse"), data_dir, adopt=False
    )
    created_at = parse_timestamp("2020-01-01")
    first_update = parse_timestamp("2024-03-01 10:00")
    second_update = parse_timestamp("2024-03-02 10:00")
    # Account "young" was created after the latest update, so the second run extracts it again.
    unchanged_rows = [
        ("idle", None, 1, created_at, None),
        ("young", None, 1, parse_timestamp("2024-03-01 11:00"), None),
    ]
    for batch_date, updated_values in (
        (NIGHT, (1, created_at, first_update)),
        (NEXT_NIGHT, (2, created_at, second_update)),
    ):
        accounts_df = make_df(
            spark, "bank_accounts", [*unchanged_rows, ("moving", None, *updated_values)]
        )
        nightly.nightly_run(
            spark, warehouse.attach(bank_accounts=accounts_df), batch_date
        )

    assert sorted(
        to_row_multiset(warehouse.read("accounts_hist").drop("valid_to")).elements()
    ) == [
        ("idle", 1, created_at, parse_timestamp("2024-03-03 00:46:59"), "N"),
        ("idle", 1, parse_timestamp("2024-03-03 00:47"), OPEN_END, "Y"),
        ("moving", 1, created_at, parse_timestamp("2024-03-02 09:59:59"), "N"),
        ("moving", 2, second_update, OPEN_END, "N"),
        ("young", 1, parse_timestamp("2024-03-01 11:00"), OPEN_END, "N"),
    ]
    assert dict(warehouse.read("load_marks").drop("schema_name").collect()) == {
        "ACCOUNTS": second_update,
        "CARDS": parse_timestamp("1800-01-01"),
        "CLIENTS": parse_timestamp("1800-01-01"),
        "TERMINALS": parse_timestamp("2024-03-02"),
    }
    assert warehouse.read("fact_transactions").count() == 1


def test_nightly_run_does_not_duplicate_standalone_loads(spark, sample_dir, tmp_path):
    root = Warehouse.create(spark, str(tmp_path), sample_dir).root
    blacklist_df = loads.load_blacklist(spark, root)
    terminals_df = syncs.sync_terminals(spark, root)
    nightly.nightly_run(spark, root)
    assert_same_rows(Warehouse.open(spark, root).read("fact_blacklist"), blacklist_df)
    assert_same_rows(refreshes.refresh_terminals(spark, root), terminals_df)


def test_catch_up_resumes_and_reevaluates_facts_affected_by_later_batch(
    spark, tmp_path
):
    # T1's tombstone takes precedence while it is open. The second batch closes it, so the version
    # with the same effective_from applies instead and turns a January transaction into a city hop.
    effective_from = parse_timestamp("2024-01-01")
    data_dir = write_tables(
        tmp_path / "data",
        terminals_hist=[
            ("T1", "ATM", "Омск", None, effective_from, OPEN_END, "Y"),
            (
                "T1",
                "ATM",
                "Омск",
                None,
                effective_from,
                parse_timestamp("2024-06-01"),
                "N",
            ),
            ("T2", "ATM", "Тверь", None, effective_from, OPEN_END, "N"),
        ],
        fact_transactions=[
            make_transaction("1", "2024-01-05 10:00", terminal="T2"),
            make_transaction("2", "2024-01-05 11:00", terminal="T1"),
        ],
    )
    for day, terminals in (("01", []), ("02", [["T1", "ATM", "Омск"]])):
        snapshot = make_sheet_rows(
            f"terminals_{day}032024.xlsx", ["T2", "ATM", "Тверь"], *terminals
        )
        blacklist = make_sheet_rows(f"passport_blacklist_{day}032024.xlsx")
        append_table_file(data_dir, "inbox_sheets", snapshot + blacklist)
        append_table_file(
            data_dir,
            "inbox_lines",
            make_text_file_rows(f"transactions_{day}032024.txt", ";;;;;;"),
        )
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"), data_dir)

    def crash_on_second_batch(step, table):
        if table == "fraud_findings" and not warehouse.read("consumed_files").isEmpty():
            raise PlannedStop

    warehouse.before_write = crash_on_second_batch
    with pytest.raises(PlannedStop):
        catch_up.nightly_catch_up(spark, warehouse)
    findings_df = catch_up.nightly_catch_up(spark, warehouse.root)
    assert to_row_multiset(findings_df.select("transaction_id", "report_dt")) == {
        ("2", date(2024, 3, 2)): 1
    }
    assert_matches_sql(findings_df, data_dir, catch_up_sql.PUBLISHED_FINDINGS)
    assert Warehouse.open(spark, warehouse.root).read("fact_transactions").count() == 4
