import os
from contextlib import contextmanager

import pytest

from cardsift.operators.joins import MAX_BROADCAST_BYTES_SETTING
from cardsift.operators.slicing import HOT_GROUP_ROWS_SETTING
from cardsift.session import build_session
from tests.made_up import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "400",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily set Spark configs. They are unset on exit, so use only keys the test session does not already set."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@pytest.fixture
def as_if_huge(spark):
    """Force the large-table code paths on small inputs: hot-group slicing and shuffle joins."""
    with session_settings(
        spark,
        {HOT_GROUP_ROWS_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture
def huge_summaries(spark, as_if_huge):
    """Extend ``as_if_huge`` by disabling broadcast for all non-empty summaries."""
    with session_settings(spark, {MAX_BROADCAST_BYTES_SETTING: "0"}):
        yield
