from __future__ import annotations

import os
from functools import partial

import pytest
from pyspark import cloudpickle

from botsieve.session import build_session
from botsieve.sinks.store import RedisStore
from tests import stand_ins
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables

cloudpickle.register_pickle_by_value(stand_ins)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "botsieve-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual time zone to verify that no result depends on it.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_option(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    profiles = [("default", 10, 10, 3, 10)]
    return write_tables(tmp_path_factory.mktemp("empty"), rule_profiles=profiles)


@pytest.fixture(scope="session")
def sample_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def redis(tmp_path):
    """Return a store whose fake client logs to ``tmp_path`` for ``stand_ins.replay_redis_commands``."""
    return RedisStore(partial(stand_ins.FakeRedisClient, str(tmp_path)), connections=2)
