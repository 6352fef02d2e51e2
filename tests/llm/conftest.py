"""Fixtures for the corpus operator tests."""

import random

import pytest

from orderloom.session import BROADCAST_LIMIT_SETTING
from tests.support import session_settings


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(spark, request):
    """Run a test with broadcast joins enabled, then disabled to simulate large lookup tables."""
    no_broadcast = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_broadcast if request.param == "shuffle" else {}):
        yield
