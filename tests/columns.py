"""Expected output schemas (column names, order and types) for queries with no reference SQL."""

EXPECTED_SCHEMAS = {
    "forecast_submission": "matchup_id string, pred double",
    "forecast_submission_as_written": "matchup_id string, pred double",
    "refresh_forecast": (
        "matchup_id string, season int, team1_id bigint, team2_id bigint, team1_seed int, "
        "team2_seed int, result_last double, result_mean double, team1_pts_mean double, "
        "team1_pie_mean double, team1_pts_last double, team1_pie_last double, "
        "team1_pts_mean2 double, team1_pie_mean2 double, team1_ordinal_rank double, "
        "team2_pts_mean double, team2_pie_mean double, team2_pts_last double, "
        "team2_pie_last double, team2_pts_mean2 double, team2_pie_mean2 double, "
        "team2_ordinal_rank double, c double, pred double"
    ),
    "forecast_releases": (
        "matchup_id string, is_new boolean, changed_features int, old_pred double, "
        "carried_pred double, new_pred double, old_c double, new_c double"
    ),
    "backtest_tournament": (
        "season int, train_rows bigint, test_rows bigint, c double, log_loss double"
    ),
    "backtest_tournament_as_written": (
        "season int, train_rows bigint, test_rows bigint, c double, log_loss double"
    ),
    "backtest_preview": (
        "place int, day_num int, team1_id bigint, team2_id bigint, result double, "
        "loss_probability double, win_probability double"
    ),
    "win_model": "term string, weight double, c double",
    "win_model_as_written": "term string, weight double, c double",
    "cv_accuracy_grid": (
        "c_index int, fold int, c double, train_rows bigint, test_rows bigint, accuracy double, "
        "log_loss double"
    ),
    "score_requests": (
        "matchup_id string, season int, team1_id bigint, team2_id bigint, pred double"
    ),
    "prediction_preview": "place int, matchup_id string, pred double",
    "explain_predictions": (
        "matchup_id string, feature string, feature_value double, contribution double"
    ),
    "bracket_advancement": "league_id bigint, team_id bigint, round_num int, survival double",
    "bracket_picks": (
        "league_id bigint, round_num int, block_num int, team_id bigint, survival double"
    ),
    "walk_forward_backtest": (
        "season int, train_rows bigint, test_rows bigint, log_loss double, brier double"
    ),
    "walk_forward_accuracy": "season int, test_rows bigint, accuracy double",
    "calibration_table": (
        "bin int, row_count bigint, wins bigint, mean_pred double, win_rate double"
    ),
    "training_window_sweep": (
        "train_offset int, train_rows bigint, test_rows bigint, log_loss double"
    ),
    "metric_set_comparison": (
        "metric_count int, feature_count int, train_rows bigint, test_rows bigint, "
        "log_loss double"
    ),
    "horizon_comparison": (
        "horizons string, train_rows bigint, test_rows bigint, log_loss double, brier double"
    ),
    "history_variant_comparison": (
        "variant_name string, train_rows bigint, test_rows bigint, log_loss double"
    ),
    "approx_history_reach": (
        "season int, game_rows bigint, approx_teams bigint, approx_pairs bigint"
    ),
    "load_game_files": (
        "delivery_id bigint, phase string, season int, day_num int, w_team_id bigint, "
        "w_score int, l_team_id bigint, l_score int, w_loc string, num_ot int, w_fgm int, "
        "w_fga int, w_fgm3 int, w_fga3 int, w_ftm int, w_fta int, w_or int, w_dr int, w_ast int, "
        "w_to int, w_stl int, w_blk int, w_pf int, l_fgm int, l_fga int, l_fgm3 int, l_fga3 int, "
        "l_ftm int, l_fta int, l_or int, l_dr int, l_ast int, l_to int, l_stl int, l_blk int, "
        "l_pf int"
    ),
    "load_seed_files": (
        "delivery_id bigint, season int, team_id bigint, bracket_code string, seed int"
    ),
    "load_ranking_files": (
        "delivery_id bigint, season int, ranking_day_num int, system_name string, team_id bigint, "
        "ordinal_rank int"
    ),
    "load_request_files": (
        "delivery_id bigint, matchup_id string, season int, team1_id bigint, team2_id bigint"
    ),
    "rejected_lines": "delivery_id bigint, input_kind string, line_text string, reason string",
    "merge_ranking_deliveries": (
        "season int, ranking_day_num int, system_name string, team_id bigint, ordinal_rank int, "
        "delivery_id bigint"
    ),
    "consolidate_inputs": (
        "input_kind string, record_key string, column_name string, change_kind string, "
        "old_value string, new_value string"
    ),
    "approx_system_coverage": (
        "system_name string, season int, rank_rows bigint, max_rank int, approx_teams bigint"
    ),
    "approx_metric_quantiles": (
        "season int, metric string, value_count bigint, p01 double, p25 double, p50 double, "
        "p75 double, p99 double"
    ),
    "adjusted_net_rating": "season int, team_id bigint, games bigint, adjusted_rating double",
    "paired_strength": "season int, team_id bigint, games bigint, wins bigint, strength double",
    "elo_ratings": "season int, team_id bigint, games bigint, rating double",
    "stream_score_requests": "matchup_id string, pred double",
    "stream_delivery_ledger": (
        "delivery_id bigint, input_kind string, data_lines bigint, accepted_lines bigint, "
        "refused_lines bigint"
    ),
}
