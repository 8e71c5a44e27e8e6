"""Configuration shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from hoopcast.functions.box_score import ALL_METRICS, CORE_METRICS
from hoopcast.schemas import PHASES

# Inverse regularisation strengths for cross-validation: ten log-spaced values from 1e-4 to 1e4.
C_GRID = tuple(10 ** (-4 + 8 * step / 9) for step in range(10))

# Lookback window, in seasons, of each team form horizon; None means the full history.
HORIZONS = {"mean": None, "last": 1, "mean2": 2, "mean3": 3}

SELECTION_METRICS = ("accuracy", "log_loss")


class Semantics(str, Enum):
    """The rule set used to compute features from games.

    ``CORRECTED`` computes features as their names describe. ``AS_WRITTEN`` preserves the legacy
    behaviour, for users who need forecasts consistent with earlier ones:

    - games lost by an unseeded team are dropped;
    - the losing team's row omits its own fouls, and so has no impact shares;
    - team form uses one game per opponent, separately for the team 1 and team 2 roles;
    - "last season" and "last two seasons" are the values of a single first game, not means;
    - a team without history has no rank;
    - requests use the features of the predicted season, regardless of the season in their id;
    - rows to be scored are scaled by their own range instead of the training range.
    """

    CORRECTED = "corrected"
    AS_WRITTEN = "as_written"


@dataclass(frozen=True)
class Settings:
    """Seasons, defaults and model options.

    Attributes:
        competition_season: The season whose tournament has not been played yet.
        predict_season: The season to predict. An earlier season runs a backtest.
        first_season: The first season included in the history.
        train_offset: Training covers this many seasons plus one, up to the predicted season.
        default_seed: The fallback seed for a team without a valid tournament entry.
        field_size: The maximum rank in a ranking system that covers all teams.
        unseen_pair_rate: The default head-to-head win rate for teams with no previous games.
        metrics: The box-score metrics used for team form features.
        horizons: The lookback windows over which team form is aggregated.
        phases: The phases whose games are used as history and as training rows.
        semantics: The rule set used to compute features from games.
        folds: The number of cross-validation folds.
        c_grid: The inverse regularisation strengths to search. A single value skips the search.
        select_by: The validation metric used to select the best ``c_grid`` value.
    """

    competition_season: int = 2018
    predict_season: int = 2018
    first_season: int = 2003
    train_offset: int = 10
    default_seed: int = 8
    field_size: int = 351
    unseen_pair_rate: float = 0.5
    metrics: tuple[str, ...] = CORE_METRICS
    horizons: tuple[str, ...] = ("mean", "last", "mean2")
    phases: tuple[str, ...] = PHASES
    semantics: Semantics = Semantics.CORRECTED
    folds: int = 5
    c_grid: tuple[float, ...] = C_GRID
    select_by: str = "accuracy"

    def __post_init__(self) -> None:
        object.__setattr__(self, "semantics", Semantics(self.semantics))
        _validate_choices("metrics", self.metrics, ALL_METRICS)
        _validate_choices("horizons", self.horizons, tuple(HORIZONS))
        _validate_choices("phases", self.phases, PHASES)
        if self.select_by not in SELECTION_METRICS:
            raise ValueError(f"select_by must be one of {', '.join(SELECTION_METRICS)}")
        if self.predict_season > self.competition_season:
            raise ValueError("predict_season must not lie after competition_season")
        if not self.training_seasons:
            raise ValueError(
                "no season to train on lies between first_season and predict_season"
            )
        if self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        if not self.c_grid or min(self.c_grid) <= 0:
            raise ValueError("c_grid must hold one or more positive values")

    @property
    def as_written(self) -> bool:
        """Whether the legacy rules apply."""
        return self.semantics is Semantics.AS_WRITTEN

    @property
    def is_backtest(self) -> bool:
        """Whether the predicted tournament has already been played."""
        return self.predict_season < self.competition_season

    @property
    def feature_rules(self) -> str:
        """The settings that affect features, serialised for storage with models and tables."""
        return (
            f"semantics {self.semantics.value}; metrics {' '.join(self.metrics)}; "
            f"horizons {' '.join(self.horizons)}; phases {' '.join(sorted(self.phases))}; "
            f"first season {self.first_season}; default seed {self.default_seed}; "
            f"field size {self.field_size}; unseen pair rate {self.unseen_pair_rate}"
        )

    def require_feature_rules(self, stored_rules: str) -> None:
        """Raise ``ValueError`` if a model or table was built with different ``feature_rules``."""
        if stored_rules != self.feature_rules:
            raise ValueError(
                f"made with other features ({stored_rules}) than these ({self.feature_rules})"
            )

    @property
    def history_seasons(self) -> range:
        """The seasons available as history for the predicted season."""
        return range(self.first_season, self.predict_season)

    @property
    def training_seasons(self) -> range:
        """The seasons to train on. The first season is excluded because it has no history."""
        start_season = max(
            self.first_season + 1, self.predict_season - 1 - self.train_offset
        )
        return range(start_season, self.predict_season)

    @property
    def feature_seasons(self) -> range:
        """The training seasons plus the predicted season."""
        return range(self.training_seasons.start, self.predict_season + 1)


def _validate_choices(
    name: str, values: tuple[str, ...], allowed: tuple[str, ...]
) -> None:
    if not values or len(set(values)) < len(values) or not set(values) <= set(allowed):
        raise ValueError(
            f"{name} must be one or more of {', '.join(allowed)}; got {values}"
        )


DEFAULTS = Settings()
AS_WRITTEN = Settings(semantics=Semantics.AS_WRITTEN)
