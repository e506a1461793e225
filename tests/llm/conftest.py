"""Fixtures that force large-corpus code paths on small test data."""

import pytest

from tallymart.llm.corpus import BROADCAST_BYTES_SETTING
from tallymart.session import settings


@pytest.fixture
def as_if_large_corpus(spark):
    """Disable broadcasting and use small Arrow batches."""
    conf_overrides = {
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf_overrides):
        yield
