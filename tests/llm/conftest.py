import pytest

from offerrank.llm import frames
from offerrank.session import session_setting


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that every lookup takes the large-table code path."""
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
