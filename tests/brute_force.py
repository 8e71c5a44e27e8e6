"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from hoopcast.schemas import RANKING_KEY
from hoopcast.settings import Settings
from hoopcast.sources.csv_inputs import INPUT_KINDS
from tests.support import expected

PAIR_KEYS = ["team1_id", "team2_id"]
SEED_ORDER = (1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15)


@cache
def stated(name: str, data_dir: str) -> pd.DataFrame:
    """Return the result of a reference SQL query as a pandas DataFrame."""
    return expected(name, data_dir).to_pandas(integer_object_nulls=True)


def read_rows(name: str, data_dir: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def load_seeds(data_dir: str) -> dict[tuple[int, int], int]:
    seeds_df = stated("team_seeds", data_dir).dropna(subset="seed")
    return dict(zip(zip(seeds_df.season, seeds_df.team_id), seeds_df.seed))


def with_seeds(df: pd.DataFrame, data_dir: str, settings: Settings) -> pd.DataFrame:
    seeds, df = load_seeds(data_dir), df.copy()
    for team in ("team1", "team2"):
        keys = zip(df.season, df[f"{team}_id"])
        df[f"{team}_seed"] = [seeds.get(key, settings.default_seed) for key in keys]
    return df


@cache
def history(data_dir: str, settings: Settings) -> pd.DataFrame:
    """Return one row per team for each eligible game, with seeds, in the legacy sort order."""
    df = stated("game_metrics", data_dir)
    df = df[df.phase.isin(settings.phases)].astype({"pts": float, "opp_pts": float})
    df = df.rename(columns={"team_id": "team1_id", "opponent_id": "team2_id"})
    df = with_seeds(df, data_dir, settings)
    if settings.as_written:
        seeds = load_seeds(data_dir)
        losers = df.team2_id.where(df.result == 1, df.team1_id)
        df = df[[key in seeds for key in zip(df.season, losers)]].copy()
        df.loc[df.result == 0, ["pie", "opp_pie"]] = np.nan
    sort_cols = ["phase", "result", "season", "day_num", *PAIR_KEYS]
    return df.sort_values(sort_cols, ascending=[False, False, True, True, True, True])


def features(matchups: pd.DataFrame, season: int, data_dir: str, settings: Settings):
    """Build the feature matrix for the matchups as of a season, imputing missing values."""
    past = history(data_dir, settings)
    past = past[past.season.between(settings.first_season, season - 1)]
    recent_agg = (lambda values: values.iloc[0]) if settings.as_written else "mean"
    pairs = pd.MultiIndex.from_frame(matchups[PAIR_KEYS].astype("int64"))
    overall = (
        past.groupby(PAIR_KEYS).result.mean().reindex(pairs).fillna(0.5).to_numpy()
    )
    last = (
        past[past.season == season - 1]
        .groupby(PAIR_KEYS)
        .result.agg(recent_agg)
        .reindex(pairs)
    )
    columns = [
        matchups.team1_seed,
        matchups.team2_seed,
        np.where(last.isna(), overall, last),
        overall,
    ]

    ranks = (
        stated("consensus_rank", data_dir)
        .query("season == @season")
        .set_index("team_id")
    )
    if settings.as_written:
        past = past.drop_duplicates(PAIR_KEYS)
        ranks = ranks[ranks.index.isin(past.team1_id)]
    horizon_specs = {"mean": (0, "mean"), "last": (season - 1, recent_agg)}
    horizon_specs.update(mean2=(season - 2, recent_agg), mean3=(season - 3, recent_agg))
    for team in PAIR_KEYS:
        group_key, prefix = (
            (team, "opp_")
            if settings.as_written and team == PAIR_KEYS[1]
            else (PAIR_KEYS[0], "")
        )
        values = [
            past[past.season >= start_season]
            .groupby(group_key)[prefix + name]
            .agg(agg_func)
            for start_season, agg_func in map(horizon_specs.get, settings.horizons)
            for name in settings.metrics
        ]
        for per_team in (*values, ranks.ordinal_rank):
            column = matchups[team].map(per_team).astype(float)
            columns.append(column.fillna(column.mean()))
    return np.array(columns, float).T


@dataclass
class Examples:
    """Matchup rows and their feature matrix."""

    rows: pd.DataFrame
    x: np.ndarray

    @property
    def y(self) -> np.ndarray:
        return self.rows.result.to_numpy()

    def scaled(self, reference: Examples | None = None) -> np.ndarray:
        low = (reference or self).x.min(axis=0)
        high = (reference or self).x.max(axis=0)
        return (self.x - low) / (high - low + 1e-14)


def _build_examples(groups, data_dir: str, settings: Settings) -> Examples:
    groups = list(groups)
    matrices = [features(df, season, data_dir, settings) for season, df in groups]
    return Examples(pd.concat(df for _, df in groups), np.vstack(matrices))


@cache
def training_examples(data_dir: str, settings: Settings) -> Examples:
    df = history(data_dir, settings)
    df = df[df.season.isin(settings.training_seasons)]
    return _build_examples(df.groupby("season"), data_dir, settings)


def tournament_examples(data_dir: str, settings: Settings) -> Examples:
    df = history(data_dir, settings)
    df = df[(df.season == settings.predict_season) & (df.phase == "tourney")]
    return _build_examples([(settings.predict_season, df)], data_dir, settings)


def request_examples(data_dir: str, settings: Settings) -> Examples:
    df = with_seeds(
        stated("parsed_requests", data_dir).query("is_valid"), data_dir, settings
    )
    groups = (
        [(settings.predict_season, df)] if settings.as_written else df.groupby("season")
    )
    return _build_examples(groups, data_dir, settings)


def fit(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Fit the logistic regression intercept and weights by iteratively reweighted least squares."""
    design = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([0] + [1 / c] * x.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        prob = predict(x, weights)
        variance = prob * (1 - prob)
        target = variance * (design @ weights) + y - prob
        weights = np.linalg.solve(
            (design.T * variance) @ design + ridge, design.T @ target
        )
    return weights


def predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(weights[0] + x @ weights[1:])))


def log_loss(y: np.ndarray, pred: np.ndarray) -> float:
    return -np.log(np.maximum(np.where(y == 1, pred, 1 - pred), 1e-15)).mean()


def assign_folds(df: pd.DataFrame, num_folds: int) -> np.ndarray:
    """Return each row's fold, splitting winner and loser rows into the same contiguous chunks."""
    fold_ids = np.empty(len(df), int)
    for result, (winner, loser) in ((1, PAIR_KEYS), (0, PAIR_KEYS[::-1])):
        side_df = df.reset_index(drop=True).query("result == @result")
        sort_cols = ["season", "phase", "day_num", winner, loser]
        sorted_index = side_df.sort_values(
            sort_cols, ascending=[True, False, True, True, True]
        ).index
        for fold, indices in enumerate(
            np.array_split(sorted_index.to_numpy(), num_folds)
        ):
            fold_ids[indices] = fold
    return fold_ids


@cache
def grid_scores(data_dir: str, settings: Settings) -> pd.DataFrame:
    training = training_examples(data_dir, settings)
    x = training.scaled()
    y = training.y
    folds = assign_folds(training.rows, settings.folds)
    scores = []
    for (c_index, c), fold in itertools.product(
        enumerate(settings.c_grid), range(settings.folds)
    ):
        is_test = folds == fold
        pred = predict(x[is_test], fit(x[~is_test], y[~is_test], c))
        accuracy = np.mean((pred > 0.5) == y[is_test])
        scores.append(
            (
                c_index,
                fold,
                c,
                sum(~is_test),
                sum(is_test),
                accuracy,
                log_loss(y[is_test], pred),
            )
        )
    columns = [
        "c_index",
        "fold",
        "c",
        "train_rows",
        "test_rows",
        "accuracy",
        "log_loss",
    ]
    return pd.DataFrame(scores, columns=columns)


def find_best_c(data_dir: str, settings: Settings) -> float:
    return (
        grid_scores(data_dir, settings).groupby("c").accuracy.mean().round(12).idxmax()
    )


def fit_and_predict(
    test_set: Examples, data_dir: str, settings: Settings, c: float
) -> np.ndarray:
    training = training_examples(data_dir, settings)
    weights = fit(training.scaled(), training.y, c)
    return predict(
        test_set.scaled(test_set if settings.as_written else training), weights
    )


def iter_regular_seasons(data_dir: str):
    """Return the per-team rows of regular-season games, grouped by season."""
    return (
        stated("game_metrics", data_dir).query("phase == 'regular'").groupby("season")
    )


def adjusted_ratings(team_games: pd.DataFrame) -> dict[int, float]:
    team_games = team_games.dropna(subset="net_rtg")
    index = {
        team: position for position, team in enumerate(team_games.team_id.unique())
    }
    system = np.eye(len(index))
    totals = np.zeros(len(index))
    for row in team_games.itertuples():
        system[index[row.team_id], index[row.team_id]] += 1
        system[index[row.team_id], index[row.opponent_id]] -= 1
        totals[index[row.team_id]] += row.net_rtg
    return dict(zip(index, 100 + np.linalg.solve(system, totals)))


def elo_ratings(team_games: pd.DataFrame) -> dict[int, float]:
    ratings = dict.fromkeys(team_games.team_id, 1500.0)
    for _, day_df in team_games.groupby("day_num"):
        previous = dict(ratings)
        for row in day_df.itertuples():
            win_prob = 1 / (
                1 + 10 ** ((previous[row.opponent_id] - previous[row.team_id]) / 400)
            )
            ratings[row.team_id] += 20 * (row.result - win_prob)
    return ratings


def bracket_survival(
    codes: dict[int, str], preds: dict[str, float]
) -> dict[tuple, float]:
    """Compute one league's survival probabilities by team and round, evaluating every matchup."""

    def win_prob(a: int, b: int) -> float:
        return preds.get(f"2018_{a}_{b}", 0.5) if a < b else 1 - win_prob(b, a)

    def advance(block: dict, opponents: dict) -> dict:
        if not opponents:
            return block
        return {
            a: p * sum(q * win_prob(a, b) for b, q in opponents.items())
            for a, p in block.items()
        }

    blocks = []
    for region in "WXYZ":
        for seed in SEED_ORDER:
            teams = [
                team
                for team, code in codes.items()
                if code.startswith(f"{region}{seed:02d}")
            ]
            if len(teams) == 2:
                blocks.append(
                    {teams[0]: win_prob(*teams), teams[1]: win_prob(*teams[::-1])}
                )
            else:
                blocks.append({team: 1 / len(teams) for team in teams})
    survival = {}
    for round_num in range(7):
        survival.update(
            {(team, round_num): p for block in blocks for team, p in block.items()}
        )
        blocks = [
            advance(a, b) | advance(b, a) for a, b in zip(blocks[::2], blocks[1::2])
        ]
    return survival


def enumerate_brackets(
    codes: dict[int, str], round_num: int = 6, block: int = 0
) -> list[list[tuple]]:
    """Return every consistent list of (round, block, team) picks for a block, winner first."""
    if round_num == 0:
        slot = f"{'WXYZ'[block // 16]}{SEED_ORDER[block % 16]:02d}"
        return [
            [(0, block, team)] for team, code in codes.items() if code.startswith(slot)
        ]
    halves = (
        enumerate_brackets(codes, round_num - 1, 2 * block + half) or [[]]
        for half in (0, 1)
    )
    return [
        [(round_num, block, half[0][2]), *upper, *lower]
        for upper, lower in itertools.product(*halves)
        for half in (upper, lower)
        if half
    ]


def split_csv_line(line: str) -> list[str] | None:
    """Split a CSV line into fields with a state machine; return None if quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" else fields


@cache
def delivered_lines(data_dir: str) -> list[dict]:
    """Return every delivered data line with its parsed values or its rejection reason."""
    parsed = []
    for delivery in read_rows("csv_deliveries", data_dir):
        text = (delivery.pop("file_text") or "").removeprefix("\ufeff")
        lines = [line for line in text.replace("\r\n", "\n").split("\n") if line]
        if delivery["input_kind"] in INPUT_KINDS:
            for index, line in enumerate(lines[1:], start=1):
                values = _parse_line(
                    delivery["input_kind"], split_csv_line(lines[0]) or [], line
                )
                line_info = {"line_index": index, "line_text": line}
                parsed.append({**delivery, **line_info, "reason": None, **values})
    return parsed


def accepted(data_dir: str, *kinds: str) -> list[dict]:
    lines = delivered_lines(data_dir)
    return [
        line for line in lines if line["input_kind"] in kinds and line["reason"] is None
    ]


def merged_rankings(data_dir: str, with_deliveries: bool = True) -> list[dict]:
    """Upsert rankings in ascending priority order, keeping the highest-priority row per key."""

    def filter_and_sort(rows):
        valid = (
            r
            for r in rows
            if r["system_name"] is not None and r["ordinal_rank"] is not None
        )
        return sorted(valid, key=lambda row: -row["ordinal_rank"])

    delivered = (
        filter_and_sort(accepted(data_dir, "rankings")) if with_deliveries else []
    )
    delivered.sort(key=lambda row: (row["delivered_at"], row["delivery_id"]))
    candidates = filter_and_sort(read_rows("team_rankings", data_dir)) + delivered
    return list(
        {tuple(row[name] for name in RANKING_KEY): row for row in candidates}.values()
    )


def _parse_line(kind: str, header: list[str], line: str) -> dict:
    fields = INPUT_KINDS[kind].fields
    cells = split_csv_line(line)
    if any(field.header not in header for field in fields):
        return {"reason": "missing_column"}
    if cells is None or len(cells) != len(header):
        return {"reason": "field_count"}
    row = {}
    for field in fields:
        value = cells[header.index(field.header)]
        if value in ("", "NA", "NaN"):
            value = None
        elif field.data_type != "string":
            limit = 2 ** (31 if field.data_type == "int" else 63)
            if not re.fullmatch("-?[0-9]+", value) or not -limit <= int(value) < limit:
                return {"reason": "bad_number"}
            value = int(value)
        row[field.name] = value
    if any(field.is_key and row[field.name] is None for field in fields):
        return {"reason": "missing_key"}
    if kind == "entries":
        digits = (row["bracket_code"] or "")[1:3]
        if not re.fullmatch("[0-9]{2}", digits):
            return {"reason": "bad_code"}
        row["seed"] = int(digits)
    if kind == "requests":
        parts = [part.strip(" ") for part in (row["matchup_id"] or "").split("_")[:3]]
        if not re.fullmatch("[0-9]{1,9}_[0-9]{1,18}_[0-9]{1,18}", "_".join(parts)):
            return {"reason": "bad_code"}
        row.update(zip(("season", *PAIR_KEYS), map(int, parts)))
    return row
