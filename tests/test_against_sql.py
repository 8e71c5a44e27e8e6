"""Test that query results match their reference SQL."""

import pytest

from hoopcast.queries.catalog import get_all_queries, has_sql
from tests.support import assert_same_rows, expected

QUERIES = {name: query for name, query in get_all_queries().items() if has_sql(name)}

# Together, these queries cover every operator that behaves differently on large inputs.
SIZE_SENSITIVE = [
    "training_set",
    "matchup_features_as_written",
    "build_history",
    "parsed_requests",
    "possible_matchups",
    "full_field_rankings",
    "pregame_consensus_rank",
    "ranking_system_accuracy",
    "ranking_system_overlap",
    "games_against_averages",
    "schedule_strength",
    "rematch_results",
    "common_opponents",
    "team_form_medians",
    "rolling_team_form",
    "cv_folds",
    "baseline_log_loss",
    "stream_history",
    "stream_consensus_rank",
]


@pytest.mark.parametrize(
    "name", ["matchup_features", "training_set_as_written", "team_form"]
)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_same_rows(QUERIES[name](spark, sample_dir), expected(name, sample_dir))
