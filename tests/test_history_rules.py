"""Tests for the nightly and corrected SCD Type 2 rules, with hand-computed expected results."""

from __future__ import annotations

from collections import defaultdict

import pytest

from nightledger.model import ACCOUNTS, TERMINALS
from nightledger.operators.refresh import refresh_history
from nightledger.operators.sync import apply_changes, changes_from_source
from nightledger.plans.syncs import compact_history
from nightledger.session import materialize
from nightledger.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, to_row_multiset
from tests.tables import OPEN_END, parse_timestamp, make_df

OLD = parse_timestamp("2025-01-01")
NOW = parse_timestamp("2026-01-01")
NEW = parse_timestamp("2027-01-01")
CLOSED_INTERVAL = (
    parse_timestamp("2023-06-01"),
    parse_timestamp("2023-12-31 23:59:59"),
)
CURRENT_INTERVAL = (parse_timestamp("2024-01-01"), OPEN_END)
CREATED = parse_timestamp("2024-01-31")
UPDATED = parse_timestamp("2024-02-01")
RUN_TIME = parse_timestamp("2024-02-02 08:00")

# Account key -> (history rows, staged values or None if absent from the source).
CASES = {
    "unchanged": ([(NOW, 1, *CURRENT_INTERVAL, "N")], (NOW, 1)),
    "changed": ([(NOW, 1, *CURRENT_INTERVAL, "N")], (NEW, 1)),
    "expiry cleared": ([(NOW, 1, *CURRENT_INTERVAL, "N")], (None, 1)),
    "expiry filled": ([(None, 1, *CURRENT_INTERVAL, "N")], (NOW, 1)),
    "client cleared": ([(NOW, 1, *CURRENT_INTERVAL, "N")], (NOW, None)),
    "client filled": ([(NOW, None, *CURRENT_INTERVAL, "N")], (NOW, 1)),
    "changed again": (
        [(OLD, 1, *CLOSED_INTERVAL, "N"), (NOW, 1, *CURRENT_INTERVAL, "N")],
        (NEW, 1),
    ),
    "changed before": (
        [(OLD, 1, *CLOSED_INTERVAL, "N"), (NOW, 1, *CURRENT_INTERVAL, "N")],
        (NOW, 1),
    ),
    "returned": (
        [(NOW, 1, *CLOSED_INTERVAL, "N"), (NOW, 1, *CURRENT_INTERVAL, "Y")],
        (NOW, 1),
    ),
    "deleted": ([(NOW, 1, *CURRENT_INTERVAL, "N")], None),
    "deleted before": (
        [(NOW, 1, *CLOSED_INTERVAL, "N"), (NOW, 1, *CURRENT_INTERVAL, "Y")],
        None,
    ),
    "new": ([], (NOW, 1)),
}


@pytest.fixture(scope="module")
def history(spark):
    rows = [(key, *row) for key, (versions, _) in CASES.items() for row in versions]
    return make_df(spark, "accounts_hist", rows)


@pytest.fixture(scope="module")
def source(spark):
    rows = [
        (key, *values, CREATED, UPDATED) for key, (_, values) in CASES.items() if values
    ]
    return make_df(spark, "bank_accounts", rows)


def actions_by_key(refreshed) -> dict:
    actions = defaultdict(list)
    for key, *_, action in sorted(
        to_row_multiset(refreshed).elements(), key=lambda row: row[-1]
    ):
        actions[key].append(action)
    return actions


def test_nightly_rules_preserve_known_defects(history, source):
    staged_df = source.withColumnsRenamed(
        {"create_dt": "created_at", "update_dt": "changed_at"}
    )
    refreshed = refresh_history(history, staged_df, ACCOUNTS, RUN_TIME).toArrow()
    assert actions_by_key(refreshed) == {
        "unchanged": ["kept"],
        "changed": ["closed_by_change", "new_version"],
        "expiry cleared": ["closed_by_change", "new_version"],
        "expiry filled": ["kept"],
        "client cleared": ["kept"],
        "client filled": ["closed_by_change", "new_version"],
        "changed again": ["closed_by_change", "kept", "new_version", "new_version"],
        "changed before": ["kept", "kept", "new_version"],
        "returned": ["kept", "kept"],
        "deleted": ["closed_by_deletion", "deletion_marker"],
        "deleted before": ["deletion_marker", "deletion_marker", "kept", "kept"],
        "new": ["first_version"],
    }
    assert {
        row[:-1]
        for row in to_row_multiset(refreshed)
        if row[0] in ("changed", "deleted", "new")
    } == {
        (
            "changed",
            NOW,
            1,
            CURRENT_INTERVAL[0],
            parse_timestamp("2024-01-31 23:59:59"),
            "N",
        ),
        ("changed", NEW, 1, UPDATED, OPEN_END, "N"),
        (
            "deleted",
            NOW,
            1,
            CURRENT_INTERVAL[0],
            parse_timestamp("2024-02-02 07:59:59"),
            "N",
        ),
        ("deleted", NOW, 1, RUN_TIME, OPEN_END, "Y"),
        ("new", NOW, 1, CREATED, OPEN_END, "N"),
    }


@pytest.mark.parametrize(
    ("staged_ids", "closed_ids"),
    [([], {"T1", None}), (["T2"], {"T1"}), (["T2", None], set())],
)
def test_null_key_on_either_side_keeps_missing_terminals_open(
    spark, staged_ids, closed_ids
):
    def make_terminals(ids):
        return make_df(
            spark,
            "terminals_hist",
            [(key, "", "", "", *CURRENT_INTERVAL, "N") for key in ids],
        )

    staged_df = make_terminals(staged_ids).selectExpr(
        *TERMINALS.columns,
        "effective_from AS created_at",
        "effective_from AS changed_at",
    )
    actions = actions_by_key(
        refresh_history(make_terminals(["T1", None]), staged_df, TERMINALS, RUN_TIME)
    )
    assert {key for key in actions if "deletion_marker" in actions[key]} == {"T1", None}
    assert {
        key for key in actions if "closed_by_deletion" in actions[key]
    } == closed_ids


def test_corrected_rules_add_one_row_per_change_and_are_idempotent(history, source):
    changes_df = materialize(changes_from_source(history, source, ACCOUNTS, RUN_TIME))
    updated_keys = ["changed", "changed again", "returned"]
    updated_keys += [
        "expiry cleared",
        "expiry filled",
        "client cleared",
        "client filled",
    ]
    expected = [(key, UPDATED, "N") for key in updated_keys]
    expected += [("new", CREATED, "N"), ("deleted", RUN_TIME, "Y")]
    actual = to_row_multiset(
        changes_df.select("account", "effective_from", "deleted_flg")
    )
    assert actual == dict.fromkeys(expected, 1)

    synced_df = apply_changes(history, changes_df, ACCOUNTS)
    assert changes_from_source(synced_df, source, ACCOUNTS, RUN_TIME).isEmpty()


def test_compact_history_is_idempotent(spark, tangled_dir):
    history_df = Warehouse.open(spark, tangled_dir).read("accounts_hist")
    compacted_df = materialize(compact_history(history_df, ACCOUNTS))
    assert_same_rows(compact_history(compacted_df, ACCOUNTS), compacted_df)
