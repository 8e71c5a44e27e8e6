"""On empty inputs, fixed-size reports keep their row counts and training raises a clear error."""

import pytest

from hoopcast.queries.catalog import get_all_queries
from tests.league import write_tables

ROW_COUNTS = {
    "build_history": 0,
    "matchup_features_as_written": 0,
    "adjusted_net_rating": 0,
    "elo_ratings": 0,
    "consolidate_inputs": 0,
    "merge_ranking_deliveries": 0,
    "stream_history": 0,
    "approx_history_reach": 12,
    "winner_loser_metrics": 14,
    "request_feature_drift": 18,
    "feature_correlations": 171,
    "cv_accuracy_grid": 50,
    "calibration_table": 10,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", ROW_COUNTS)
def test_row_count(spark, empty_dir, name):
    assert len(get_all_queries()[name](spark, empty_dir).collect()) == ROW_COUNTS[name]


def test_training_raises_without_games(spark, empty_dir):
    with pytest.raises(ValueError, match="no games"):
        get_all_queries()["forecast_submission"](spark, empty_dir)
