"""Tests that streaming results are unaffected by micro-batch boundaries and crash recovery."""

from __future__ import annotations

from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from nightledger import Warehouse
from nightledger.plans.loads import load_transactions
from nightledger.streaming import (
    activity,
    activity_sql,
    alerts,
    alerts_sql,
    arrivals,
    arrivals_sql,
)
from nightledger.streaming.feeds import transaction_feed
from nightledger.streaming.runner import run_stream
from tests.compare import assert_matches_sql, to_row_multiset
from tests.tables import (
    OPEN_END,
    parse_timestamp,
    append_table_file,
    make_text_file_rows,
    make_transaction,
    write_tables,
)
from tests.tangled_bank import generate_random_bank


def in_thirds(rows):
    return [rows[start::3] for start in range(3)]


def by_file(rows):
    """Split rows into batches of whole files by file date: March 1, March 2 and all others."""

    def get_batch_number(row):
        return next((day for day in (1, 2) if f"_0{day}032024" in row[0]), 3)

    return [
        list(batch)
        for _, batch in groupby(sorted(rows, key=get_batch_number), get_batch_number)
    ]


PER_CARD_STREAMS = [
    (alerts.stream_city_hop, alerts_sql.HOP_ALERTS, "fact_transactions", in_thirds),
    (
        activity.stream_card_sessions,
        activity_sql.CARD_SESSIONS,
        "fact_transactions",
        in_thirds,
    ),
]
STREAMS = [
    (
        arrivals.stream_load_transactions,
        arrivals_sql.INSERTED_TRANSACTIONS,
        "inbox_lines",
        by_file,
    ),
    (
        arrivals.stream_terminal_history,
        arrivals_sql.TERMINAL_HISTORY,
        "inbox_sheets",
        by_file,
    ),
    (
        arrivals.stream_terminal_history,
        arrivals_sql.TERMINAL_HISTORY,
        "inbox_sheets",
        in_thirds,
    ),
    (
        alerts.stream_blacklist_rescreen,
        alerts_sql.NEWLY_BLACKLISTED_CLIENTS,
        "inbox_sheets",
        in_thirds,
    ),
    (
        alerts.stream_document_alerts,
        alerts_sql.DOCUMENT_ALERTS,
        "fact_transactions",
        in_thirds,
    ),
    (
        activity.stream_terminal_hourly,
        activity_sql.TERMINAL_HOURS,
        "fact_transactions",
        in_thirds,
    ),
    *PER_CARD_STREAMS,
]


def create_warehouse(spark, tmp_path, **tables) -> tuple[str, str]:
    data_dir = write_tables(tmp_path / "data", **tables)
    return data_dir, Warehouse.create(spark, str(tmp_path / "warehouse"), data_dir).root


@pytest.fixture(scope="class")
def after_three_runs(spark, side_by_side, tmp_path_factory):
    case_dirs = {case: tmp_path_factory.mktemp("stream") for case in STREAMS}

    def run(case):
        job, _, table, split_fn = case
        tables = generate_random_bank(seed=2)
        batches = split_fn(tables.pop(table))
        data_dir, root = create_warehouse(spark, case_dirs[case], **tables)
        for batch in batches:
            append_table_file(data_dir, table, batch)
            result_df = job(spark, root)
        return result_df.toArrow(), data_dir

    return side_by_side(run)


class TestBatchBoundaries:
    @pytest.mark.parametrize(
        "case",
        STREAMS,
        ids=[f"{job.__name__}-{split_fn.__name__}" for job, _, _, split_fn in STREAMS],
    )
    def test_incremental_runs_match_batch_sql(self, case, after_three_runs):
        result, data_dir = after_three_runs[case].result()
        assert_matches_sql(result, data_dir, sql=case[1])


@pytest.mark.usefixtures("everything_is_hot")
class TestBatchBoundariesOfHotCards:
    @pytest.mark.parametrize(
        "case", PER_CARD_STREAMS, ids=lambda case: case[0].__name__
    )
    def test_incremental_runs_match_batch_sql(self, case, after_three_runs):
        result, data_dir = after_three_runs[case].result()
        assert_matches_sql(result, data_dir, sql=case[1])


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_is_applied_exactly_once_after_crash(spark, tmp_path, after_commit):
    rows = [make_transaction("1", "2024-01-01")]
    _, root = create_warehouse(spark, tmp_path, fact_transactions=rows)

    def run_copy_stream(warehouse):
        feed = transaction_feed(warehouse)
        run_stream(
            warehouse,
            "copy",
            feed,
            lambda step, batch_df: step.append("copy", batch_df),
        )
        return warehouse.read("copy")

    failing_warehouse = Warehouse.open(spark, root)
    original_commit = failing_warehouse.journal.add

    def crash_on_commit(entry):
        if after_commit:
            original_commit(entry)
        raise OSError("power cut")

    failing_warehouse.journal.add = crash_on_commit
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_copy_stream(failing_warehouse)
    assert to_row_multiset(run_copy_stream(Warehouse.open(spark, root))) == {rows[0]: 1}


def test_stream_processes_each_warehouse_load_once(spark, tmp_path):
    _, root = create_warehouse(
        spark,
        tmp_path,
        fact_transactions=[make_transaction("1", "2024-03-01 10:00")],
        inbox_lines=make_text_file_rows(
            "transactions_01032024.txt", "2;2024-03-01 10:59:59;;;;REJECT;T1"
        ),
    )
    activity.stream_terminal_hourly(spark, root)
    load_transactions(spark, root)
    for _ in range(2):
        hourly_df = activity.stream_terminal_hourly(spark, root)
        assert to_row_multiset(hourly_df) == {
            ("T1", parse_timestamp("2024-03-01 10:00"), 2, 1, 1): 1
        }


def test_late_row_retracts_next_day_alert(spark, tmp_path):
    terminals = [
        (city, "ATM", city, None, parse_timestamp("2020-01-01"), OPEN_END, "N")
        for city in ("T1", "T2")
    ]
    initial_rows = [
        make_transaction("1", "2024-01-01 20:00", terminal="T1"),
        make_transaction("3", "2024-01-02 06:00", terminal="T2"),
        make_transaction("4", "2024-01-03 05:00", terminal="T1"),
    ]
    data_dir, root = create_warehouse(
        spark, tmp_path, fact_transactions=initial_rows, terminals_hist=terminals
    )

    def run_and_collect_alerted_ids():
        return sorted(
            row.transaction_id for row in alerts.stream_city_hop(spark, root).collect()
        )

    assert run_and_collect_alerted_ids() == ["3", "4"]
    append_table_file(
        data_dir,
        "fact_transactions",
        [make_transaction("2", "2024-01-01 23:00", terminal="T2")],
    )
    assert run_and_collect_alerted_ids() == ["2", "4"]


def test_late_row_merges_sessions_across_midnight(spark, tmp_path):
    initial_rows = [
        make_transaction("1", "2024-01-01 23:30"),
        make_transaction("3", "2024-01-02 00:30"),
    ]
    data_dir, root = create_warehouse(spark, tmp_path, fact_transactions=initial_rows)
    assert activity.stream_card_sessions(spark, root).count() == 2
    late_row = make_transaction("2", "2024-01-02", terminal="T2")
    append_table_file(data_dir, "fact_transactions", [late_row, initial_rows[1]])
    assert to_row_multiset(activity.stream_card_sessions(spark, root)) == {
        (
            "C1",
            parse_timestamp("2024-01-01 23:30"),
            parse_timestamp("2024-01-02 00:30"),
            3,
            0,
            2,
        ): 1
    }
