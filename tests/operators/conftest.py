"""Fixtures that force small inputs through the code paths used for large datasets."""

import pytest

from snapshotlake.operators import skew


@pytest.fixture
def small_shards(monkeypatch):
    """Lower the hot-key threshold to 50 rows."""
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 50)


@pytest.fixture
def spread_out(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
