from __future__ import annotations

import pytest

from nightledger.llm import tables
from tests.tables import settings


@pytest.fixture
def nothing_is_broadcast(spark, monkeypatch):
    """Disable broadcast joins to exercise the shuffle joins otherwise used only on large corpora."""
    monkeypatch.setattr(tables, "BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
