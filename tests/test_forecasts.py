"""Test the model queries against reference features built in pandas and a model fitted in NumPy."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from hoopcast.functions.box_score import ALL_METRICS, CORE_METRICS, EXTENDED_METRICS
from hoopcast.operators.bracket import select_optimal_picks
from hoopcast.operators.features import feature_names
from hoopcast.queries import forecasts, streams
from hoopcast.runtime import create_local_df
from hoopcast.settings import AS_WRITTEN, DEFAULTS
from tests import brute_force
from tests.columns import EXPECTED_SCHEMAS
from tests.support import assert_schema, assert_query_result, assert_same_values

BACKTEST = replace(DEFAULTS, predict_season=2017)


def expected_backtest(data_dir, settings, c=1.0):
    test_set = brute_force.tournament_examples(data_dir, settings)
    pred = brute_force.fit_and_predict(test_set, data_dir, settings, c)
    return {
        "season": settings.predict_season,
        "train_rows": len(brute_force.training_examples(data_dir, settings).x),
        "test_rows": len(pred),
        "c": c,
        "log_loss": brute_force.log_loss(test_set.y, pred),
        "brier": np.mean((test_set.y - pred) ** 2),
        "accuracy": (
            np.nan if np.isnan(pred).any() else np.mean((pred > 0.5) == test_set.y)
        ),
        "rows": test_set.rows.assign(pred=pred),
    }


def expected_walk_forward(data_dir):
    seasons = {
        row["season"] for row in brute_force.read_rows("tourney_games", data_dir)
    }
    test_seasons = sorted(seasons.intersection(range(2008, 2018)))
    return [
        expected_backtest(data_dir, replace(DEFAULTS, predict_season=season))
        for season in test_seasons
    ]


def expected_scored_requests(data_dir, settings=DEFAULTS, c=1.0):
    requests = brute_force.request_examples(data_dir, settings)
    return requests.rows.assign(
        pred=brute_force.fit_and_predict(requests, data_dir, settings, c)
    )


@pytest.mark.parametrize(
    "query, settings",
    [
        (forecasts.forecast_submission, DEFAULTS),
        (forecasts.forecast_submission_as_written, AS_WRITTEN),
    ],
)
def test_forecast(spark, odd_dir, query, settings):
    expected = expected_scored_requests(
        odd_dir, settings, brute_force.find_best_c(odd_dir, settings)
    )
    assert_query_result(query, spark, odd_dir, expected)


@pytest.mark.parametrize(
    "query, settings",
    [
        (forecasts.backtest_tournament, BACKTEST),
        (
            forecasts.backtest_tournament_as_written,
            replace(AS_WRITTEN, predict_season=2017),
        ),
    ],
)
def test_backtest(spark, odd_dir, query, settings):
    expected = expected_backtest(
        odd_dir, settings, brute_force.find_best_c(odd_dir, settings)
    )
    assert_query_result(query, spark, odd_dir, [expected])


def test_backtest_preview_skips_the_first_row(spark, odd_dir):
    rows = expected_backtest(
        odd_dir, BACKTEST, brute_force.find_best_c(odd_dir, BACKTEST)
    )["rows"]
    preview = rows.sort_values(["day_num", "team1_id", "team2_id", "result"]).iloc[1:20]
    expected = preview.assign(
        place=range(2, len(preview) + 2),
        loss_probability=1 - preview.pred,
        win_probability=preview.pred,
    )
    assert_query_result(forecasts.backtest_preview, spark, odd_dir, expected)


def test_cross_validation_grid(spark, odd_dir):
    expected = brute_force.grid_scores(odd_dir, DEFAULTS)
    assert_query_result(forecasts.cv_accuracy_grid, spark, odd_dir, expected)


@pytest.mark.parametrize(
    "query, settings",
    [(forecasts.win_model, DEFAULTS), (forecasts.win_model_as_written, AS_WRITTEN)],
)
def test_win_model(spark, odd_dir, query, settings):
    training = brute_force.training_examples(odd_dir, settings)
    c = brute_force.find_best_c(odd_dir, settings)
    weights = brute_force.fit(training.scaled(), training.y, c)
    terms = ["intercept", *feature_names(DEFAULTS)]
    expected = [
        {"term": term, "weight": weight, "c": c} for term, weight in zip(terms, weights)
    ]
    assert_query_result(query, spark, odd_dir, expected)


def test_scoring_from_a_saved_model(spark, odd_dir):
    assert_query_result(
        forecasts.score_requests, spark, odd_dir, expected_scored_requests(odd_dir)
    )


def test_prediction_preview(spark, odd_dir):
    sort_cols = ["season", "team1_id", "team2_id", "matchup_id"]
    preview = expected_scored_requests(odd_dir).sort_values(
        sort_cols, ascending=[False, True, True, True]
    )[:20]
    expected = preview.assign(place=range(1, 21))
    assert_query_result(forecasts.prediction_preview, spark, odd_dir, expected)


def test_explanations_decompose_log_odds_by_feature(spark, odd_dir):
    training = brute_force.training_examples(odd_dir, DEFAULTS)
    requests = brute_force.request_examples(odd_dir, DEFAULTS)
    weights = brute_force.fit(training.scaled(), training.y, 1.0)
    contribution_matrix = weights[1:] * (
        requests.scaled(training) - training.scaled().mean(axis=0)
    )
    columns = ("matchup_id", "feature", "feature_value", "contribution")
    expected = {
        (matchup_id, row[0]): dict(zip(columns, (matchup_id, *row)))
        for matchup_id, values, contributions in zip(
            requests.rows.matchup_id, requests.x, contribution_matrix
        )
        for row in zip(feature_names(DEFAULTS), values, contributions)
    }
    assert_query_result(
        forecasts.explain_predictions, spark, odd_dir, list(expected.values())
    )


def test_assert_same_values_fails_on_missing_column(spark):
    with pytest.raises(AssertionError):
        assert_same_values(
            spark.range(1), [{"id": 0, "loss": 0.5}], "id bigint, loss double"
        )


def fields_and_predictions(odd_dir):
    scored = expected_scored_requests(odd_dir).dropna(subset="pred")
    preds = dict(zip(scored.matchup_id, scored.pred))
    league_by_team = {
        t["team_id"]: t["league_id"] for t in brute_force.read_rows("teams", odd_dir)
    }
    codes_by_league = defaultdict(dict)
    for row in brute_force.read_rows("tourney_entries", odd_dir):
        if row["season"] == 2018 and league_by_team.get(row["team_id"]) is not None:
            codes_by_league[league_by_team[row["team_id"]]][row["team_id"]] = (
                row["bracket_code"] or ""
            )
    return codes_by_league, preds


def test_bracket_picks_maximize_expected_score(spark, odd_dir):
    result = forecasts.bracket_picks(spark, odd_dir)
    assert_schema(result, EXPECTED_SCHEMAS["bracket_picks"])
    rows = result.collect()
    codes_by_league, preds = fields_and_predictions(odd_dir)
    assert {row.league_id for row in rows} == codes_by_league.keys()
    for league, codes in codes_by_league.items():
        survival = brute_force.bracket_survival(codes, preds)
        brackets = brute_force.enumerate_brackets(codes)
        picks = [row for row in rows if row.league_id == league]
        assert sorted(row[1:4] for row in picks) in map(sorted, brackets)
        assert [row.survival for row in picks] == pytest.approx(
            [survival[r[3], r[1]] for r in picks]
        )
        best_score = max(
            sum(survival[team, r] for r, _, team in bracket) for bracket in brackets
        )
        assert sum(row.survival for row in picks) == pytest.approx(best_score)


def test_picks_prefer_likely_champion_over_first_round_favorite(spark):
    entrants = create_local_df(
        spark, [(1, 0, 9), (2, 1, 9)], "team_id long, slot int, league_id long"
    )
    survival_by_team = {
        1: [1, 0.55, 0.1, 0.1, 0.1, 0.1, 0.1],
        2: [1, 0.45, 0.4, 0.3, 0.2, 0.1, 0.05],
    }
    survival = [
        (team, r, float(p))
        for team, probs in survival_by_team.items()
        for r, p in enumerate(probs)
    ]
    survival = create_local_df(
        spark, survival, "team_id long, round_num int, survival double"
    )
    assert {
        row.team_id
        for row in select_optimal_picks(entrants, survival).collect()
        if row.round_num
    } == {2}


def test_bracket_advancement(spark, odd_dir):
    codes_by_league, preds = fields_and_predictions(odd_dir)
    expected = [
        {
            "league_id": league,
            "team_id": team,
            "round_num": round_num,
            "survival": survival,
        }
        for league, codes in codes_by_league.items()
        for (team, round_num), survival in brute_force.bracket_survival(
            codes, preds
        ).items()
    ]
    assert_query_result(forecasts.bracket_advancement, spark, odd_dir, expected)


def test_walk_forward_backtest(spark, odd_dir):
    assert_query_result(
        forecasts.walk_forward_backtest, spark, odd_dir, expected_walk_forward(odd_dir)
    )


def test_walk_forward_accuracy(spark, odd_dir):
    assert_query_result(
        forecasts.walk_forward_accuracy, spark, odd_dir, expected_walk_forward(odd_dir)
    )


def test_calibration_table(spark, odd_dir):
    seasons = [
        s["rows"] for s in expected_walk_forward(odd_dir) if not np.isnan(s["log_loss"])
    ]
    pred, result = np.concatenate([rows[["pred", "result"]] for rows in seasons]).T
    expected = []
    for bin_index in range(10):
        in_bin = np.minimum(9, np.floor(10 * pred)) == bin_index
        expected.append(
            {
                "bin": bin_index,
                "row_count": in_bin.sum(),
                "wins": int(result[in_bin].sum()),
            }
        )
        if in_bin.any():
            expected[-1].update(
                mean_pred=pred[in_bin].mean(), win_rate=result[in_bin].mean()
            )
    assert_query_result(forecasts.calibration_table, spark, odd_dir, expected)


def test_training_window_sweep(spark, odd_dir):
    expected = [
        {
            "train_offset": offset,
            **expected_backtest(odd_dir, replace(BACKTEST, train_offset=offset)),
        }
        for offset in range(13)
    ]
    assert_query_result(forecasts.training_window_sweep, spark, odd_dir, expected)


def test_metric_set_comparison(spark, odd_dir):
    feature_counts = {CORE_METRICS: 18, EXTENDED_METRICS: 54, ALL_METRICS: 90}
    expected = [
        {
            "metric_count": len(metrics),
            "feature_count": feature_count,
            **expected_backtest(odd_dir, replace(BACKTEST, metrics=metrics)),
        }
        for metrics, feature_count in feature_counts.items()
    ]
    assert_query_result(forecasts.metric_set_comparison, spark, odd_dir, expected)


def test_horizon_comparison(spark, odd_dir):
    expected = [
        {
            "horizons": names,
            **expected_backtest(
                odd_dir, replace(BACKTEST, horizons=tuple(names.split()))
            ),
        }
        for names in ("mean", "mean last", "mean last mean2", "mean last mean2 mean3")
    ]
    assert_query_result(forecasts.horizon_comparison, spark, odd_dir, expected)


def test_history_variant_comparison(spark, odd_dir):
    variants = {
        "base": BACKTEST,
        "default_seed_17": replace(BACKTEST, default_seed=17),
        "tourney_only": replace(BACKTEST, phases=("tourney",)),
    }
    expected = [
        {"variant_name": name, **expected_backtest(odd_dir, settings)}
        for name, settings in variants.items()
    ]
    assert_query_result(forecasts.history_variant_comparison, spark, odd_dir, expected)


def test_stream_scoring_imputes_missing_features_with_training_means(spark, odd_dir):
    training = brute_force.training_examples(odd_dir, DEFAULTS)
    rows = brute_force.stated("unfilled_features", odd_dir).query("phase.isna()")
    x = rows[feature_names(DEFAULTS)].to_numpy(float)
    imputed = brute_force.Examples(
        rows, np.where(np.isnan(x), training.x.mean(axis=0), x)
    )
    weights = brute_force.fit(training.scaled(), training.y, 1.0)
    expected = rows.assign(pred=brute_force.predict(imputed.scaled(training), weights))
    assert expected.pred.notna().all()
    assert_query_result(streams.stream_score_requests, spark, odd_dir, expected)
