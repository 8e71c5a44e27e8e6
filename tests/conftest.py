"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from hoopcast.runtime import build_session, session_settings
from tests import league


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The test data spans a DST transition in this time zone, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the smallest sample dataset."""
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def league_dir() -> str:
    """Path to the sample dataset containing one complete league."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to a small dataset with nulls, duplicates, malformed text and extreme values."""
    return league.write_tables(
        tmp_path_factory.mktemp("odd"), **league.make_edge_case_league()
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths by disabling auto-broadcast and lowering skew thresholds."""
    monkeypatch.setattr("hoopcast.operators.skew.MIN_SALT_ROWS", 2)
    monkeypatch.setattr("hoopcast.operators.skew.HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr("hoopcast.operators.skew.REPEATS_PER_TASK", 7)
    monkeypatch.setattr("hoopcast.operators.ordering.VALUES_PER_SLICE", 16)
    monkeypatch.setattr("hoopcast.runtime.LOOP_ROWS_PER_TASK", 2)
    monkeypatch.setattr("hoopcast.operators.schedules.GAMES_PER_TASK", 0)
    monkeypatch.setattr("hoopcast.operators.bracket.ENTRANTS_PER_TILE", 2)
    monkeypatch.setattr("hoopcast.operators.overlap.SYSTEMS_PER_TILE", 2)
    monkeypatch.setattr("hoopcast.operators.overlap.TEAMS_PER_CELL", 3)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Use tiny input splits so that tasks start in every possible CSV parser state."""
    monkeypatch.setattr("hoopcast.sources.csv_records.LINES_PER_RUN", 3)
    settings = {
        "spark.sql.files.maxPartitionBytes": "61",
        "spark.sql.files.maxPartitionNum": "16",
    }
    with session_settings(spark, settings):
        yield


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))
