"""Tests for deliveries that arrive as files on disk, with one folder per input kind."""

import os
from datetime import timedelta, timezone

import pytest
from hoopcast.sources.inputs import Inputs
from hoopcast.streaming.feeds import read_input_stream
from tests.league import NOON


def drop(folder, name, content, offset_hours):
    path = folder / "csv_deliveries.csv" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    mtime = (
        NOON.replace(tzinfo=timezone.utc) + timedelta(hours=offset_hours)
    ).timestamp()
    os.utime(path, (mtime, mtime))


def test_csv_streaming_rejects_tables_other_than_deliveries(spark, tmp_path):
    (tmp_path / "team_rankings.csv").mkdir()
    with pytest.raises(ValueError, match="csv_deliveries"):
        read_input_stream(Inputs(spark, str(tmp_path)), "team_rankings")
