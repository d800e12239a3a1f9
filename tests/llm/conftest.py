import os

import pytest

from moodmill.operators import joins
from tests.helpers import session_settings


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join_plan(request, spark, monkeypatch):
    """Run a test with broadcast joins, then with the shuffle joins used for large tables."""
    settings = {}
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings):
        yield
