"""Season ratings that allow for whom a team played: adjusted margins and strengths.

Every rating depends on the opponents' ratings, so a season is one sparse system of equations. It is
solved by Newton's method with conjugate gradients inside, in memory if it fits a task
(``schedules``).

Larger seasons are solved together by a loop of jobs. Their games are first reduced to pairings: a
team, an opponent, their number of ``games`` and the team's total ``score`` in them. These are
shuffled once and stay put. An iteration is a single job that moves one number per team to them,
stores one row per team over an earlier state, and takes the sums for the next step on the way.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from hoopcast.functions.expressions import double_literal, to_columns
from hoopcast.operators.history import explode_team_games, with_metrics
from hoopcast.operators.schedules import (
    Schedule,
    compute_season_ratings,
    check_season_sizes,
    split_seasons_by_size,
)
from hoopcast.operators.skew import (
    HotKeys,
    counted_hot_keys,
    repeated_joins,
    salted_join,
)
from hoopcast.runtime import (
    LoopState,
    rebind_to_session,
    build_loop_session,
    materialize,
    measured,
)

# Ratings have settled when no team's own equation would move its rating by more than this.
TOLERANCE = 1e-10
MAX_NEWTON_STEPS = 50
MAX_INNER_STEPS = 1_000

_TEAM_KEY = ["season", "team_id"]
_OPPONENT_KEY = ["season", "opponent_id"]
_RECORD_COLUMNS = [*_TEAM_KEY, "games", "score"]
_MAX_UPDATE_EXPR = "coalesce(max(abs(residual / diagonal)), 0)"


class ConvergenceWarning(RuntimeWarning):
    """An iteration ran out of steps; its ratings are the best found so far."""


@dataclass(frozen=True)
class ScoreModel:
    """How a lead in rating turns into an expected score per game.

    The ratings sought make each team's expected total equal its real one, counting in
    ``anchor_games`` imagined even games against a team rated 0, which make the solution unique.
    """

    is_logistic: bool
    anchor_games: int

    def curve(self, lead: str) -> tuple[str, str]:
        """SQL for the expected score and its slope."""
        if not self.is_logistic:
            return f"({lead})", "1D"
        chance = f"(1 / (1 + exp(-({lead}))))"
        return chance, f"({chance} * (1 - {chance}))"

    def expected(self, leads: np.ndarray | float) -> np.ndarray | float:
        """The expected scores of ``curve``, for arrays."""
        return 1 / (1 + np.exp(-leads)) if self.is_logistic else leads

    def slopes(self, leads: np.ndarray) -> np.ndarray | float:
        """The slopes of ``curve``, for arrays."""
        return self.expected(leads) * self.expected(-leads) if self.is_logistic else 1.0

    def inner_tolerance(self, error: float) -> float:
        """How exactly to solve for a Newton step: roughly, while the curve is still far off."""
        return max(TOLERANCE / 2, error * min(error, 0.1) if self.is_logistic else 0)

    def damping(self, longest_step: float) -> float:
        """The share of a Newton step to take. The logistic curve bends within a few units."""
        return 2 / max(longest_step, 2) if self.is_logistic else 1.0


MARGIN_MODEL = ScoreModel(is_logistic=False, anchor_games=1)
WIN_MODEL = ScoreModel(is_logistic=True, anchor_games=2)


def compute_adjusted_margins(games: DataFrame) -> DataFrame:
    """Each team's net rating per season, adjusted for its opponents; 100 is an average team.

    With r the rating less 100: r = (sum over the team's games of its net rating plus the
    opponent's r) / (games + 1). Games without a net rating are left out.
    """
    counted = with_metrics(games, ["net_rtg"]).where("w_net_rtg IS NOT NULL")
    rated = _fit_ratings(counted, "net_rtg", MARGIN_MODEL)
    return rated.selectExpr(*_TEAM_KEY, "games", "100 + rating AS adjusted_rating")


def paired_strengths(games: DataFrame) -> DataFrame:
    """Each team's Bradley-Terry strength per season: a beats b with the chance a / (a + b).

    Every team is given one win and one loss against a team of strength 1, so that unbeaten teams
    stay finite.
    """
    rated = _fit_ratings(
        games.selectExpr("*", "1D AS w_wins", "0D AS l_wins"), "wins", WIN_MODEL
    )
    return rated.selectExpr(
        *_TEAM_KEY, "games", "bigint(score) AS wins", "exp(rating) AS strength"
    )


def _fit_ratings(games: DataFrame, score: str, model: ScoreModel) -> DataFrame:
    """Each team's ``games``, ``score`` and the ``rating`` at which it is expected to score that."""
    fitting, larger = split_seasons_by_size(
        games, materialize(check_season_sizes(games, f"w_{score}"))
    )
    solve = partial(_fit_ratings_local, model, MAX_NEWTON_STEPS, MAX_INNER_STEPS)
    schema = "score double, rating double, move double"
    rated = materialize(compute_season_ratings(fitting, f"w_{score}", solve, schema))
    if larger is not None:
        rated = rated.unionByName(
            _fit_ratings_distributed(explode_team_games(larger, [score]), score, model)
        )
    (move,) = rated.selectExpr("coalesce(max(move), 0)").first()
    if not move <= TOLERANCE:
        message = f"the ratings have not settled: one would still move by {move:.3g}"
        warnings.warn(message, ConvergenceWarning, stacklevel=3)
    return rated


def _fit_ratings_local(
    model: ScoreModel, newton_steps: int, inner_steps: int, season: Schedule
) -> dict[str, np.ndarray]:
    """Each team's ``score`` and ``rating``, and how far its own equation would ``move`` that."""

    def surplus(games: slice) -> np.ndarray:
        return season.values[games] - model.expected(season.leads(rating, games))

    def weigh(games: slice) -> np.ndarray:
        weights[games] = model.slopes(season.leads(rating, games))
        return weights[games]

    def push(direction: np.ndarray) -> np.ndarray:
        pulls = season.totals(
            lambda games: weights[games] * season.leads(direction, games), -1
        )
        return pulls + anchor * direction

    rating, weights = np.zeros(len(season.teams)), np.empty_like(season.values)
    even = model.expected(0.0)
    for steps_left in range(newton_steps, -1, -1):
        anchor = model.anchor_games * model.slopes(rating)
        diagonal = season.totals(weigh, 1) + anchor
        residual = season.totals(surplus, -1) + model.anchor_games * (
            even - model.expected(rating)
        )
        move = np.abs(residual / diagonal)
        if move.max() <= TOLERANCE or not steps_left:
            break
        within = model.inner_tolerance(move.max())
        step = _solve_cg_local(push, diagonal, residual, within, inner_steps)
        rating += model.damping(np.abs(step).max()) * step
    # The loser scores as far below an even game as the winner does above it.
    beyond_even = season.totals(lambda games: season.values[games] - even, -1)
    return {
        "score": beyond_even + season.totals(lambda _: even, 1),
        "rating": rating,
        "move": move,
    }


def _solve_cg_local(
    push: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    residual: np.ndarray,
    within: float,
    max_steps: int,
) -> np.ndarray:
    """The step that ``push`` turns into the residual, by the same method as ``_solve``."""
    step = np.zeros_like(residual)
    direction = residual / diagonal
    energy = np.sum(residual * direction)
    for _ in range(max_steps):
        pushed = push(direction)
        length = energy / np.sum(direction * pushed)
        step += length * direction
        residual = residual - length * pushed
        scaled = residual / diagonal
        if np.abs(scaled).max() <= within:
            break
        energy, earlier = np.sum(residual * scaled), energy
        direction = scaled + energy / earlier * direction
    return step


def _fit_ratings_distributed(
    sides: DataFrame, score: str, model: ScoreModel
) -> DataFrame:
    """What ``_balance_in_task`` gives, for seasons of any size."""
    totals = to_columns("count(*) AS games", f"sum({score}) AS score")
    pairings, size = measured(
        sides.groupBy(*_TEAM_KEY, "opponent_id").agg(*totals), rows="count(*)"
    )
    saved, saved_links, saved_system, saved_steps = (
        LoopState(sides.sparkSession, label)
        for label in ("ratings", "links", "system", "steps")
    )
    pairings = rebind_to_session(
        pairings, build_loop_session(sides.sparkSession, size["rows"])
    )
    record = to_columns(
        "sum(games) games", "sum(score) score", "count(*) count", "0D rating"
    )
    teams = materialize(pairings.groupBy(*_TEAM_KEY).agg(*record))
    # Pairings come in both directions, so the busy teams are also the busy opponents.
    busy = counted_hot_keys(teams, _TEAM_KEY, size["rows"])
    rated = pairings.selectExpr("*", "0D AS rating", "0D AS their_rating")
    for steps_left in range(MAX_NEWTON_STEPS, -1, -1):
        links = saved_links.store(_compute_pairing_terms(rated, model))
        system, found = saved_system.measured(
            _build_newton_system(teams, links, model), move=_MAX_UPDATE_EXPR
        )
        if found["move"] <= TOLERANCE or not steps_left:
            break
        with repeated_joins(links.drop("surplus"), _OPPONENT_KEY, busy) as join_links:
            within = model.inner_tolerance(found["move"])
            solved, longest = _solve_cg_distributed(
                system, join_links, within, saved_steps
            )
        step = f"{double_literal(model.damping(longest))} * step"
        teams = saved.store(
            solved.selectExpr(*_RECORD_COLUMNS, f"rating + {step} AS rating")
        )
        rated = _with_both_ratings(pairings, teams, busy)
    settled = system.selectExpr(
        *_RECORD_COLUMNS, "rating", "abs(residual / diagonal) AS move"
    )
    return rebind_to_session(settled, sides.sparkSession)


def _compute_pairing_terms(rated: DataFrame, model: ScoreModel) -> DataFrame:
    """Per pairing: the score beyond what is expected, and how fast that falls with the rating."""
    expected, slope = model.curve("rating - their_rating")
    return rated.selectExpr(
        *_TEAM_KEY,
        "opponent_id",
        f"games * {slope} weight",
        f"score - games * {expected} surplus",
    )


def _build_newton_system(
    teams: DataFrame, links: DataFrame, model: ScoreModel
) -> DataFrame:
    """Each team's row of the linear system for a Newton step, less its entries for opponents."""
    (expected, slope), (even, _) = model.curve("rating"), model.curve("0D")
    totals = links.select(*_TEAM_KEY, "weight", "surplus")
    return _with_team_sums(teams.select(*_RECORD_COLUMNS, "rating"), totals).selectExpr(
        *_RECORD_COLUMNS,
        "rating",
        f"weight + {model.anchor_games} * {slope} AS diagonal",
        f"surplus + {model.anchor_games} * ({even} - {expected}) AS residual",
    )


def _with_both_ratings(
    pairings: DataFrame, teams: DataFrame, busy: HotKeys
) -> DataFrame:
    own = salted_join(
        pairings, teams.select(*_TEAM_KEY, "rating"), _TEAM_KEY, "inner", busy
    )
    theirs = teams.selectExpr(
        "season", "team_id AS opponent_id", "rating AS their_rating"
    )
    return salted_join(own, theirs, _OPPONENT_KEY, "inner", busy)


def _with_team_sums(teams: DataFrame, values: DataFrame) -> DataFrame:
    """Add each team's sums of the other columns of ``values``, in one shuffle and with no join."""
    kept = (f"max({name}) AS {name}" for name in teams.columns if name not in _TEAM_KEY)
    sums = (
        f"sum({name}) AS {name}" for name in values.columns if name not in _TEAM_KEY
    )
    both = teams.unionByName(values, allowMissingColumns=True)
    return both.groupBy(*_TEAM_KEY).agg(*to_columns(*kept, *sums))


def _solve_cg_distributed(
    system: DataFrame,
    join_links: Callable[[DataFrame], DataFrame],
    within: float,
    saved: LoopState,
) -> tuple[DataFrame, float]:
    """Add the Newton ``step``, by conjugate gradients preconditioned with the diagonal.

    The longest step is returned too. The next residual's energy is expanded into sums over the
    current one, so that an iteration needs only one set of sums.
    """
    kept = [*_RECORD_COLUMNS, "rating", "diagonal"]
    state = system.selectExpr(
        *kept, "0D AS step", "residual / diagonal AS direction", "residual"
    )
    for steps_left in range(MAX_INNER_STEPS, -1, -1):
        directions = state.selectExpr("season", "team_id AS opponent_id", "direction")
        pulls = join_links(directions).selectExpr(
            *_TEAM_KEY, "weight * direction AS pull"
        )
        state, sums = saved.measured(
            _with_team_sums(state, pulls).selectExpr(
                "*", "diagonal * direction - pull AS pushed"
            ),
            move=_MAX_UPDATE_EXPR,
            longest="max(abs(step))",
            energy="sum(residual * residual / diagonal)",
            curvature="sum(direction * pushed)",
            mixed="sum(residual * pushed / diagonal)",
            square="sum(pushed * pushed / diagonal)",
        )
        if sums["move"] <= within or not steps_left:
            break
        length = sums["energy"] / sums["curvature"]
        change = length * (length * sums["square"] - 2 * sums["mixed"]) / sums["energy"]
        residual = f"(residual - {double_literal(length)} * pushed)"
        state = state.selectExpr(
            *kept,
            f"step + {double_literal(length)} * direction AS step",
            f"{residual} / diagonal + {double_literal(max(0.0, 1 + change))} * direction AS direction",
            f"{residual} AS residual",
        )
    return state, sums["longest"]
