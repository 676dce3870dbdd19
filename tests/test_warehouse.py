"""Tests that warehouse steps commit atomically and are recorded as finished."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from nightledger import Warehouse
from nightledger.session import scratch_folder
from nightledger.sources.journal import ConcurrentRunError
from tests.compare import to_row_multiset
from tests.tables import make_df, write_tables


@pytest.fixture
def warehouse(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", fact_blacklist=[("stored", None)])
    return Warehouse.create(spark, str(tmp_path / "warehouse"), data_dir)


def make_blacklist_df(spark, passport_num, day=1):
    return make_df(spark, "fact_blacklist", [(passport_num, date(2024, 1, day))])


def collect_passport_numbers(df):
    return sorted(row.passport_num for row in df.collect())


def test_writes_are_isolated_until_step_commits(spark, warehouse):
    with warehouse.step("first") as step:
        step.append("fact_blacklist", make_blacklist_df(spark, "new"))
        assert collect_passport_numbers(step.read("fact_blacklist")) == [
            "new",
            "stored",
        ]
        assert collect_passport_numbers(step.written("fact_blacklist")) == ["new"]
        assert collect_passport_numbers(
            Warehouse.open(spark, warehouse.root).read("fact_blacklist")
        ) == ["stored"]
    reopened = Warehouse.open(spark, warehouse.root)
    assert collect_passport_numbers(reopened.read("fact_blacklist")) == [
        "new",
        "stored",
    ]
    assert reopened.has_finished("first")


def test_append_conforms_to_schema_and_rejects_missing_columns(spark, warehouse):
    with warehouse.step() as step:
        mismatched_df = spark.sql(
            "SELECT 'extra' AS note, NULL AS entry_dt, 'new' AS passport_num"
        )
        step.append("fact_blacklist", mismatched_df)
        with pytest.raises(AnalysisException, match="entry_dt"):
            step.append("fact_blacklist", mismatched_df.drop("entry_dt"))
    stored_df = spark.read.parquet(warehouse.folders("fact_blacklist")[-1])
    assert stored_df.dtypes == [("passport_num", "string"), ("entry_dt", "date")]


def test_failed_write_rolls_back_entire_step(spark, warehouse):
    failing_df = spark.range(1).select(
        raise_error("out of order").cast("int").alias("value")
    )
    with pytest.raises(Exception, match="out of order"), warehouse.step(
        "broken"
    ) as step:
        step.replace("fact_blacklist", make_blacklist_df(spark, "new"))
        step.append("other", failing_df)
    for instance in (warehouse, Warehouse.open(spark, warehouse.root)):
        assert collect_passport_numbers(instance.read("fact_blacklist")) == ["stored"]
        assert not instance.has_finished("broken")


def test_run_once_skips_finished_step(spark, warehouse):
    calls = []
    for _ in range(2):
        Warehouse.open(spark, warehouse.root).run_once("only once", calls.append)
    assert len(calls) == 1


def test_stale_writer_raises_concurrent_run_error(spark, warehouse):
    stale_writer = Warehouse.open(spark, warehouse.root)
    warehouse.run_once("first", lambda step: None)
    with pytest.raises(ConcurrentRunError):
        stale_writer.run_once("second", lambda step: None)


def test_create_fails_if_warehouse_exists(spark, warehouse):
    with pytest.raises(FileExistsError):
        Warehouse.create(spark, warehouse.root, warehouse.data_dir)


def test_replace_days_does_not_rewrite_other_partitions(spark, warehouse):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    df = make_df(spark, "fact_blacklist", zip("abc", days))
    warehouse.publish("dated", df, by_day="entry_dt")
    first_day_files = warehouse.read("dated", days[:1]).inputFiles()
    with warehouse.step() as step:
        step.replace_days(
            "dated", make_blacklist_df(spark, "B", day=2), "entry_dt", days[1:]
        )
    assert to_row_multiset(warehouse.read("dated")) == {
        ("a", days[0]): 1,
        ("B", days[1]): 1,
    }
    assert warehouse.read("dated", days[:1]).inputFiles() == first_day_files


def test_only_replaced_folders_are_listed_as_unused(spark, warehouse):
    warehouse.publish("plain", make_blacklist_df(spark, "old"))
    replaced_folders = warehouse.folders("plain")
    warehouse.publish("plain", make_blacklist_df(spark, "new"))
    warehouse.publish("dated", make_blacklist_df(spark, "new"), by_day="entry_dt")
    assert Warehouse.open(spark, warehouse.root).unused_folders() == replaced_folders


def test_dry_run_does_not_modify_data_dir(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    paths_before = sorted(Path(data_dir).rglob("*"))
    Warehouse.open(spark, data_dir).publish(
        "fact_blacklist", make_blacklist_df(spark, "new")
    )
    assert sorted(Path(data_dir).rglob("*")) == paths_before


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch_folder(configured_session, "rows").startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_cluster_session({}), "rows")
