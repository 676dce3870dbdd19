from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from nightledger import build_session
from nightledger.operators.slices import (
    HOT_OPERATIONS_THRESHOLD,
    HOT_VERSIONS_THRESHOLD,
)
from tests.tables import settings, write_tables
from tests.tangled_bank import generate_random_bank


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test jobs are too small to benefit from the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one with DST and a half-hour offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_random_bank(seed=1)
    )


@pytest.fixture(scope="class")
def everything_is_hot(spark):
    """Lower the hot-key thresholds so that even small keys are sliced, exercising skew handling."""
    with settings(
        spark,
        {HOT_OPERATIONS_THRESHOLD.setting: "20", HOT_VERSIONS_THRESHOLD.setting: "4"},
    ):
        yield


@pytest.fixture(scope="class")
def side_by_side(request):
    """Return a runner that calls ``run_case(case)`` concurrently for a class's selected cases.

    Small Spark jobs spend most of their time waiting, so this is much faster than running them
    sequentially. Each test gets its own result or exception from the future keyed by its case.
    """
    tests = (item for item in request.session.items if item.cls is request.cls)
    cases = [test.callspec.params["case"] for test in tests]

    def run_concurrently(run_case) -> dict[object, Future]:
        with ThreadPoolExecutor(6) as pool:
            return {case: pool.submit(run_case, case) for case in cases}

    return run_concurrently
