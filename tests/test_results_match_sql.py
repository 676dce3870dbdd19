"""Tests that each job with an exact result matches its DuckDB SQL in columns, types and rows."""

from __future__ import annotations

import pytest

from nightledger.plans import (
    audits,
    audits_sql,
    catch_up,
    catch_up_sql,
    desk,
    desk_sql,
    drills,
    drills_sql,
    fraud,
    fraud_sql,
    intake,
    intake_sql,
    loads,
    loads_sql,
    networks,
    networks_sql,
    nightly,
    nightly_sql,
    patterns,
    patterns_sql,
    point_in_time,
    point_in_time_sql,
    refreshes,
    refreshes_sql,
    repairs,
    repairs_sql,
    syncs,
    syncs_sql,
)
from nightledger.streaming import (
    activity,
    activity_sql,
    alerts,
    alerts_sql,
    arrivals,
    arrivals_sql,
)
from tests.compare import assert_matches_sql

JOBS = {
    nightly.nightly_run: nightly_sql.NIGHTLY_REPORT,
    nightly.nightly_first_run: nightly_sql.FIRST_REPORT,
    nightly.nightly_second_run: nightly_sql.CONSECUTIVE_REPORTS,
    repairs.repair_false_deletions: repairs_sql.REPAIRED_HISTORIES,
    repairs.back_out_transaction_file: repairs_sql.WITHDRAWAL_CHANGES,
    repairs.erase_departed_clients: repairs_sql.ERASED_REPORT,
    catch_up.nightly_catch_up: catch_up_sql.PUBLISHED_FINDINGS,
    drills.nightly_restart: drills_sql.COUNTS_AFTER_NIGHT,
    drills.inbox_consume_once: drills_sql.LANDING_LEDGER,
    intake.inbox_file_catalog: intake_sql.FILE_CATALOG,
    intake.parse_transaction_files: intake_sql.PARSED_TRANSACTIONS,
    intake.transaction_rejects: intake_sql.REJECTED_LINES,
    intake.read_terminal_snapshots: intake_sql.TERMINAL_SNAPSHOTS,
    intake.terminal_snapshot_diff: intake_sql.SNAPSHOT_DIFFERENCES,
    intake.load_control_totals: intake_sql.CONTROL_TOTALS,
    intake.late_arrival_profile: intake_sql.LATE_ARRIVALS,
    intake.resent_transaction_conflicts: intake_sql.RESENT_CONFLICTS,
    loads.load_blacklist: loads_sql.LOADED_BLACKLIST,
    loads.load_transactions: loads_sql.LOADED_TRANSACTIONS,
    loads.upsert_transaction_corrections: loads_sql.CORRECTED_TRANSACTIONS,
    loads.restate_daily_totals: loads_sql.DAILY_TOTALS,
    refreshes.refresh_terminals: refreshes_sql.REFRESHED_TERMINALS,
    refreshes.refresh_accounts: refreshes_sql.REFRESHED_ACCOUNTS,
    refreshes.refresh_cards: refreshes_sql.REFRESHED_CARDS,
    refreshes.refresh_clients: refreshes_sql.REFRESHED_CLIENTS,
    refreshes.refresh_preview: refreshes_sql.REFRESH_ACTIONS,
    refreshes.replay_terminal_snapshots: refreshes_sql.REPLAYED_TERMINALS,
    refreshes.extract_source_deltas: refreshes_sql.SOURCE_DELTAS,
    refreshes.upsert_load_marks: refreshes_sql.ADVANCED_WATERMARKS,
    syncs.sync_accounts: syncs_sql.SYNCED_ACCOUNTS,
    syncs.sync_cards: syncs_sql.SYNCED_CARDS,
    syncs.sync_clients: syncs_sql.SYNCED_CLIENTS,
    syncs.sync_terminals: syncs_sql.SYNCED_TERMINALS,
    syncs.compact_client_history: syncs_sql.COMPACTED_CLIENTS,
    audits.source_change_audit: audits_sql.SOURCE_CHANGES,
    audits.source_key_reconciliation: audits_sql.KEY_VERDICTS,
    audits.history_integrity_audit: audits_sql.HISTORY_FAULTS,
    audits.orphan_references: audits_sql.ORPHANS,
    audits.join_fanout_audit: audits_sql.JOIN_FANOUT,
    audits.fact_quality_by_day: audits_sql.FACT_QUALITY,
    audits.blacklist_near_misses: audits_sql.NEAR_MISSES,
    point_in_time.card_portfolio_as_of: point_in_time_sql.CARD_PORTFOLIO,
    point_in_time.card_ownership_timeline: point_in_time_sql.CARD_OWNERSHIP,
    point_in_time.enrich_transactions_as_of: point_in_time_sql.ENRICHED_TRANSACTIONS,
    point_in_time.turnover_rollup: point_in_time_sql.TURNOVER_ROLLUP,
    fraud.fraud_document_expiry: fraud_sql.DOCUMENT_REPORT,
    fraud.fraud_city_hop: fraud_sql.CITY_HOP_REPORT,
    fraud.fraud_report_append: fraud_sql.TWO_NIGHT_REPORT,
    fraud.fraud_report_increment: fraud_sql.REPORT_INCREMENT,
    fraud.fraud_documents_as_of: fraud_sql.DOCUMENT_FINDINGS,
    fraud.fraud_city_hop_as_of: fraud_sql.HOP_FINDINGS,
    desk.fraud_daily_summary: desk_sql.DAILY_SUMMARY,
    desk.fraud_cases: desk_sql.CASES,
    desk.fraud_rule_comparison: desk_sql.RULE_COMPARISON,
    desk.terminal_fraud_ranking: desk_sql.TERMINAL_RANKING,
    desk.city_hop_routes: desk_sql.HOP_ROUTES,
    desk.blacklist_exposure: desk_sql.BLACKLIST_EXPOSURE,
    desk.expiring_documents: desk_sql.EXPIRING_DOCUMENTS,
    patterns.fraud_amount_guessing: patterns_sql.AMOUNT_GUESSES,
    patterns.card_velocity_alerts: patterns_sql.VELOCITY_ALERTS,
    patterns.use_after_deletion: patterns_sql.USES_AFTER_DELETION,
    patterns.cash_out_after_phone_change: patterns_sql.CASH_AFTER_PHONE_CHANGE,
    patterns.common_points_of_use: patterns_sql.COMMON_POINTS,
    networks.identity_rings: networks_sql.IDENTITY_RINGS,
    networks.blacklist_link_distance: networks_sql.LINK_DISTANCES,
    networks.card_terminal_risk_spread: networks_sql.RISK_SCORES,
    arrivals.stream_load_transactions: arrivals_sql.INSERTED_TRANSACTIONS,
    arrivals.stream_terminal_history: arrivals_sql.TERMINAL_HISTORY,
    alerts.stream_document_alerts: alerts_sql.DOCUMENT_ALERTS,
    alerts.stream_city_hop: alerts_sql.HOP_ALERTS,
    alerts.stream_blacklist_rescreen: alerts_sql.NEWLY_BLACKLISTED_CLIENTS,
    activity.stream_terminal_hourly: activity_sql.TERMINAL_HOURS,
    activity.stream_card_sessions: activity_sql.CARD_SESSIONS,
}

# One job per hot-key slicing strategy.
SLICING_JOBS = [
    syncs.compact_client_history,
    audits.history_integrity_audit,
    point_in_time.card_ownership_timeline,
    point_in_time.enrich_transactions_as_of,
    fraud.fraud_city_hop,
    fraud.fraud_documents_as_of,
    fraud.fraud_city_hop_as_of,
    patterns.fraud_amount_guessing,
    patterns.use_after_deletion,
    patterns.cash_out_after_phone_change,
    activity.stream_card_sessions,
]

# Together, these jobs cover every table and rule.
END_TO_END_JOBS = [
    nightly.nightly_run,
    catch_up.nightly_catch_up,
    desk.fraud_rule_comparison,
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("case", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="class")
def on_tangled_rows(spark, side_by_side, tangled_dir):
    return side_by_side(lambda job: job(spark, tangled_dir).toArrow())


@pytest.fixture(scope="class")
def on_sample_tables(spark, side_by_side, sample_dir):
    return side_by_side(lambda job: job(spark, sample_dir).toArrow())


class TestOnTangledRows:
    @parametrize_jobs(JOBS)
    def test_matches_sql(self, case, on_tangled_rows, tangled_dir):
        result = on_tangled_rows[case].result()
        assert result.num_rows > 0
        assert_matches_sql(result, tangled_dir, JOBS[case])


@pytest.mark.usefixtures("everything_is_hot")
class TestWithEveryKeySliced:
    @parametrize_jobs(SLICING_JOBS)
    def test_matches_sql(self, case, on_tangled_rows, tangled_dir):
        assert_matches_sql(on_tangled_rows[case].result(), tangled_dir, JOBS[case])


class TestOnSampleTables:
    @parametrize_jobs(END_TO_END_JOBS)
    def test_matches_sql(self, case, on_sample_tables, sample_dir):
        assert_matches_sql(on_sample_tables[case].result(), sample_dir, JOBS[case])
