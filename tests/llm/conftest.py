import pytest

from lintel.llm import joins
from lintel.sources import scratch
from tests.llm.support import executed_plan


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark, monkeypatch):
    """Run a test twice: with broadcast joins enabled, then disabled to force shuffle joins."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the executed plan of every scratch table that a test writes."""
    plans = []
    original_writer = scratch.parquet_writer

    def capture_plan(df):
        plans.append(executed_plan(df))
        return original_writer(df)

    monkeypatch.setattr(scratch, "parquet_writer", capture_plan)
    return plans
