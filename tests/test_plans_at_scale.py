"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from nightledger import Warehouse
from nightledger.model import TERMINALS
from nightledger.operators import facts, timeline
from nightledger.operators.joins import lookup_join
from nightledger.operators.marks import changed_since
from nightledger.operators.refresh import refresh_history
from nightledger.operators.slices import (
    HOT_OPERATIONS_THRESHOLD,
    SLICE_COLUMN,
    DEFAULT_SLICE_ID,
)
from nightledger.plans import audits, desk, desk_sql, fraud, fraud_sql, networks
from nightledger.rules import documents
from nightledger.rules.operations import card_slices
from tests.compare import assert_matches_sql, to_row_multiset
from tests.small_bank import LONG_AGO, SMALL_BANK
from tests.tables import (
    OPEN_END,
    parse_timestamp,
    make_df,
    settings,
    make_transaction,
    write_tables,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def skewed(spark):
    """Return one day of transactions, a third on a single card, plus a few with outlier dates."""
    return spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 'fleet', string(id % 50000)) AS card_num",
        """if(id % 999 = 0, TIMESTAMP_NTZ '1900-01-01', TIMESTAMP_NTZ '2024-01-01')
            + make_dt_interval(0, 0, 0, pmod(hash(id), 86400)) AS transaction_date""",
    )


def test_hot_card_is_split_into_small_slices(skewed):
    slices = card_slices(skewed)
    slice_sizes_df = (
        slices.assign(skewed, "card_num", "transaction_date")
        .groupBy("card_num", SLICE_COLUMN)
        .count()
    )
    assert not slices.piled_up
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 1000
    assert slice_sizes_df.filter("card_num = 'fleet'").count() < 1000


def test_duplicate_report_rows_are_read_by_multiple_tasks(spark, tmp_path):
    warehouse = Warehouse.open(spark, write_tables(tmp_path))
    finding = (LONG_AGO, "P1", "Зорин Ян Ильич", "+1", "1", LONG_AGO.date())
    finding_df = broadcast(make_df(spark, "fraud_report", [finding]))
    with warehouse.step() as step:
        step.append(
            "fraud_report",
            spark.range(1_000_000, numPartitions=1).crossJoin(finding_df),
        )
    with settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        partition_sizes_df = (
            warehouse.read("fraud_report").groupBy(spark_partition_id()).count()
        )
        assert [row["count"] for row in partition_sizes_df.collect()] == [250_000] * 4


def test_duplicate_rows_are_aggregated_before_sorting(skewed):
    event_time = expr(
        "if(card_num = 'fleet', TIMESTAMP_NTZ '2024-01-01', transaction_date)"
    )
    duplicates_df = skewed.withColumn("transaction_date", event_time)
    aggregated_df = (
        card_slices(duplicates_df)
        .fold_copies(duplicates_df)
        .filter("card_num = 'fleet'")
    )
    assert [row.copies for row in aggregated_df.collect()] == [100_000]


def test_distinct_rows_with_same_timestamp_are_sliced_by_sort_order(spark, skewed):
    event_time = expr(
        "if(card_num = 'fleet', TIMESTAMP_NTZ '2024-01-01', transaction_date)"
    )
    tied_df = skewed.withColumns(
        {"id": F.hash("transaction_date"), "transaction_date": event_time}
    )
    sliced_df = card_slices(tied_df).assign_in_order(
        tied_df, "card_num", ["transaction_date", "id"]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32", **NO_COALESCING_CONF}):
        assert (
            sliced_df.groupBy("card_num", SLICE_COLUMN)
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 15_000
        )


def test_burst_in_sparse_history_is_split_across_slices(skewed):
    days_back = "if(minute(transaction_date) < 9, second(transaction_date) * 99, 0)"
    event_time = expr(f"transaction_date - make_dt_interval({days_back})")
    bursty_df = skewed.withColumn("transaction_date", event_time)
    sliced_df = card_slices(bursty_df).assign(bursty_df, "card_num", "transaction_date")
    assert (
        sliced_df.groupBy("card_num", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 10_000
    )


def test_lookup_join_with_aggregate_splits_skewed_partition(spark, skewed, plan_of):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | skew_join_conf):
        joined_df = lookup_join(skewed, skewed.groupBy("card_num").count(), "card_num")
        aggregated_df = joined_df.groupBy("card_num").agg(
            F.max("transaction_date"), F.max("count").alias("n")
        )
        hot_cards_df = aggregated_df.filter("n > 100")
        assert [row.card_num for row in hot_cards_df.collect()] == ["fleet"]
        assert "skew=true" in plan_of(hot_cards_df)


@pytest.mark.parametrize(
    "job",
    [desk.fraud_daily_summary, audits.join_fanout_audit, networks.similar_clients],
    ids=lambda job: job.__name__,
)
def test_job_plans_avoid_unscalable_operators(spark, tangled_dir, plan_of, job):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = plan_of(job(spark, tangled_dir))
    assert not re.search("Broadcast|CartesianProduct|Python|SinglePartition", plan)


def test_null_aware_deletion_avoids_broadcast(spark, tangled_dir, plan_of):
    history_df = Warehouse.open(spark, tangled_dir).read("terminals_hist")
    staged_df = history_df.selectExpr(
        "*", "effective_from AS created_at", "effective_from AS changed_at"
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = plan_of(
            refresh_history(
                history_df, staged_df, TERMINALS, parse_timestamp("2024-03-02")
            )
        )
    assert "Broadcast" not in plan


def test_watermark_filter_is_pushed_down(spark, tangled_dir, plan_of):
    source_df = Warehouse.open(spark, tangled_dir).read("bank_cards")
    plan = plan_of(source_df.filter(changed_since(parse_timestamp("2024-02-01"))))
    assert "PushedFilters: [Or(GreaterThan(update_dt" in plan


def test_city_hop_scans_facts_once_and_prunes_columns(spark, tangled_dir, plan_of):
    plan = plan_of(fraud.fraud_city_hop_as_of(spark, tangled_dir))
    assert plan.count("fact_transactions.parquet") == 1
    assert "oper_result" not in plan


def test_ranking_applies_partial_limit_before_shuffle(spark, tangled_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        desk.terminal_fraud_ranking(spark, tangled_dir)
    )


def test_many_hot_keys_are_all_sliced_without_broadcast(spark, plan_of):
    df = spark.range(75_000).selectExpr(
        "string(id % 25000) AS card_num",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS transaction_date",
    )
    with settings(
        spark, {HOT_OPERATIONS_THRESHOLD.setting: "3", **NO_AUTO_BROADCAST_CONF}
    ):
        sliced_df = card_slices(df).assign(df, "card_num", "transaction_date")
        assert "Broadcast" not in plan_of(sliced_df)
        assert sliced_df.filter(col(SLICE_COLUMN) == DEFAULT_SLICE_ID).isEmpty()


@pytest.mark.parametrize(
    ("client", "joins"), [(9, 1), (1, 4)], ids=["without_card", "with_card"]
)
def test_stepwise_joins_apply_only_to_facts_with_long_histories(
    spark, tmp_path, plan_of, client, joins
):
    attributes = SMALL_BANK["clients_hist"][0][1:8]
    versions = [
        (client, *attributes, LONG_AGO + timedelta(days=n), OPEN_END, "N")
        for n in range(400)
    ]
    tables = SMALL_BANK | {"clients_hist": SMALL_BANK["clients_hist"] + versions}
    data_dir = write_tables(tmp_path, **tables)
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        findings_df = fraud.fraud_documents_as_of(spark, data_dir)
        assert (
            len(re.findall("Join condition: .*transaction_date", plan_of(findings_df)))
            == joins
        )
        assert_matches_sql(findings_df, data_dir, fraud_sql.DOCUMENT_FINDINGS)


@pytest.mark.parametrize("singly", [10, 1000])
def test_resent_old_id_adds_no_unrelated_merge_candidates(spark, monkeypatch, singly):
    monkeypatch.setattr(facts, "_SINGLY_MATCHED_IDS", singly)
    ids_df = spark.range(10_000, 20_100).selectExpr(
        "string(id) AS transaction_id", "id"
    )
    stored_df = ids_df.filter("id < 20000")
    incoming_df = ids_df.filter("id = 10007 OR id >= 19980")
    candidate_ids = {
        int(row[0])
        for row in facts.find_candidate_ids(stored_df, incoming_df).collect()
    }
    assert candidate_ids == {10_007, *range(19_980, 20_000)}


@pytest.mark.parametrize("sampled", [0, 5])
def test_candidate_ids_are_complete_regardless_of_sampled_boundary(
    spark, monkeypatch, sampled
):
    monkeypatch.setattr(facts, "_SINGLY_MATCHED_IDS", 50)
    monkeypatch.setattr(facts, "_SAMPLED_IDS", sampled)
    stored_df = spark.range(10_000, 20_000).selectExpr(
        "string(id) AS transaction_id", "id"
    )
    resent_twice_df = stored_df.union(stored_df).filter("id % 100 = 0")
    candidate_ids = [
        int(row[0])
        for row in facts.find_candidate_ids(stored_df, resent_twice_df).collect()
    ]
    assert len(candidate_ids) == len(set(candidate_ids))
    assert set(candidate_ids) >= set(range(10_000, 20_000, 100))


def test_batch_with_only_null_ids_has_no_candidates(spark):
    stored_df = spark.range(3).selectExpr("nullif(string(id), '0') AS transaction_id")
    assert facts.find_candidate_ids(
        stored_df, stored_df.filter("transaction_id IS NULL")
    ).isEmpty()


def test_future_dated_transactions_are_joined_separately(spark, monkeypatch):
    accounts = [
        ("expired", parse_timestamp("2020-01-01")),
        ("valid", parse_timestamp("2030-01-01")),
    ]
    passport_exprs = (
        "'1' AS passport_num",
        "valid_to AS passport_valid_to",
        "false AS listed",
    )
    holders_df = make_df(spark, "card_num string, valid_to timestamp_ntz", accounts)
    holders_df = holders_df.selectExpr("*", *passport_exprs, "1 AS copies")
    run_time = parse_timestamp("2024-03-02")
    future_time = parse_timestamp("2099-01-01")
    transactions = [
        (card, event_time, "T1")
        for card, _ in accounts
        for event_time in (None, run_time, future_time)
    ]
    schema = "card_num string, transaction_date timestamp_ntz, terminal string"
    materialized_dfs = []
    original_materialize = documents.materialize
    monkeypatch.setattr(
        documents,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )

    findings_df = documents.nightly_findings(
        make_df(spark, schema, transactions),
        holders_df,
        make_df(spark, "terminals_hist", []),
        run_time,
    )
    flagged = sorted(
        to_row_multiset(findings_df.select("card_num", "event_dt")).elements()
    )
    assert flagged == [
        ("expired", run_time),
        ("expired", future_time),
        ("valid", future_time),
    ]
    assert [df.count() for df in materialized_dfs] == [1, 2]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (fraud.fraud_documents_as_of, fraud_sql.DOCUMENT_FINDINGS),
        (desk.fraud_rule_comparison, desk_sql.RULE_COMPARISON),
    ],
    ids=["findings", "comparison"],
)
def test_outlier_date_uses_separate_as_of_join(spark, tmp_path, monkeypatch, job, sql):
    outlier = make_transaction("9", "9000-01-01 00:00", "1.00")
    tables = {
        "fact_blacklist": [],
        "fact_transactions": [*SMALL_BANK["fact_transactions"], outlier],
    }
    data_dir = write_tables(tmp_path, **SMALL_BANK | tables)
    materialized_dfs = []
    original_materialize = timeline.materialize
    monkeypatch.setattr(
        timeline,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )

    assert_matches_sql(job(spark, data_dir), data_dir, sql)
    accounts = [
        {row.account for row in periods_df.select("account").collect()}
        for periods_df in materialized_dfs
    ]
    assert accounts == [{"A2", "A3"}, {"A1", "A2", "A3"}]
