"""Training pipeline: build features from the inputs and fit the win model."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from hoopcast.functions.expressions import in_seasons
from hoopcast.operators.blocks import FeatureBlocks
from hoopcast.operators.features import (
    FeatureTables,
    MatchupSet,
    SeasonAggregates,
    feature_names,
    get_season_range,
)
from hoopcast.operators.history import filter_eligible_games, with_metrics
from hoopcast.operators.logistic import (
    FitSpec,
    WinModel,
    fit_models,
    validate_no_missing_features,
)
from hoopcast.operators.rankings import get_consensus_ranks
from hoopcast.operators.validation import GridSearchResult, assign_folds, cross_validate
from hoopcast.runtime import run_concurrently, materialize
from hoopcast.schemas import GAME_KEY, TOURNEY
from hoopcast.settings import DEFAULTS, Settings
from hoopcast.sources.inputs import Inputs


class FeaturePlan:
    """Builds the matchup sets, features and model for the given inputs and settings."""

    def __init__(self, inputs: Inputs, settings: Settings = DEFAULTS) -> None:
        self.inputs = inputs
        self.settings = settings
        self.feature_names = feature_names(settings)
        history = inputs.games.where(f"season >= {settings.first_season}")
        self.games = filter_eligible_games(history, inputs.seeds, settings)
        if settings.as_written:
            # Materialise because few games remain after the seed join and they are read repeatedly.
            metric_cols = (
                f"{side}_{name}" for side in "wl" for name in settings.metrics
            )
            metrics_df = with_metrics(self.games, settings.metrics).select(
                *GAME_KEY, *metric_cols
            )
            self.games = materialize(metrics_df)

    def totals(self, seasons: range | None = None) -> SeasonAggregates:
        """Return the aggregates needed for features as of the given seasons (default: all)."""
        ranks = get_consensus_ranks(
            self.inputs.rankings, self.settings.field_size, seasons
        )
        return SeasonAggregates.of(self.games, ranks, self.inputs.seeds, self.settings)

    def training(self, seasons: range | None = None) -> MatchupSet:
        """Return matchups for all games in the given seasons (default: the training seasons)."""
        seasons = seasons or self.settings.training_seasons
        return MatchupSet.from_games("training", self.games, seasons)

    def tournaments(self, seasons: range) -> MatchupSet:
        """Return matchups for the tournament games in the given seasons."""
        return MatchupSet.from_games(
            "tournaments", self.games.where(f"phase = '{TOURNEY}'"), seasons
        )

    @cached_property
    def requests(self) -> MatchupSet:
        """The matchups for the valid prediction requests."""
        return MatchupSet.from_requests(self.inputs.requests, self.settings)

    def stored_totals(self) -> SeasonAggregates:
        """Return ``totals`` for all seasons, with form and ranks materialised for reuse."""
        totals = self.totals()
        tasks = (partial(materialize, df) for df in (totals.form, totals.ranks))
        form, ranks = run_concurrently(self.inputs.spark, tasks)
        return replace(totals, form=form, ranks=ranks)

    def tables(
        self, *matchup_sets: MatchupSet, totals: SeasonAggregates | None = None
    ) -> FeatureTables:
        """Build feature tables covering all the given matchup sets, reusing ``totals`` if given."""
        return FeatureTables.covering(
            matchup_sets,
            totals or self.totals(get_season_range(matchup_sets)),
            self.settings,
        )

    def features(self, matchups: MatchupSet) -> DataFrame:
        """Return the imputed features of one matchup set. For several sets, share ``tables``."""
        return self.tables(matchups).features(matchups)

    def search(self) -> GridSearchResult:
        """Cross-validate every value in ``c_grid`` on the training set."""
        blocks = self._blocks(*self._prepare(by_fold=True))
        return cross_validate(blocks, self.settings.c_grid, self.settings.folds)

    def fit(self, totals: SeasonAggregates | None = None) -> WinModel:
        """Fit the win model on the training set, with a grid search if ``c_grid`` has several values.

        Pass ``totals`` to reuse this plan's precomputed aggregates.

        Raises:
            MissingFeatureError: Before fitting, if a training feature is still null after imputation.
        """
        return self._fit(*self._prepare(self._searches, totals=totals))

    def fit_for(self, matchups: MatchupSet) -> tuple[WinModel, DataFrame]:
        """Fit the model and concurrently compute features for ``matchups`` from the same tables."""
        tables, training_set = self._prepare(self._searches, matchups)
        model, features = run_concurrently(
            self.inputs.spark,
            [
                lambda: self._fit(tables, training_set),
                lambda: materialize(tables.features(matchups)),
            ],
        )
        return model, features

    @property
    def _searches(self) -> bool:
        return len(self.settings.c_grid) > 1

    def _prepare(
        self,
        by_fold: bool,
        *extra_sets: MatchupSet,
        totals: SeasonAggregates | None = None,
    ) -> tuple[FeatureTables, MatchupSet]:
        """Return the feature tables and the training set, whose ``fold`` is 0 unless ``by_fold``."""
        seasons = self.settings.training_seasons
        games = self.games.where(in_seasons(seasons)).select(*GAME_KEY)

        def add_fold_column() -> DataFrame:
            if by_fold:
                return assign_folds(games, self.settings.folds)
            return games.selectExpr("*", "0 AS fold")

        build_tables = partial(self.tables, self.training(), *extra_sets, totals=totals)
        tables, games_with_folds = run_concurrently(
            self.inputs.spark, [build_tables, add_fold_column]
        )
        return tables, MatchupSet.from_games(
            "training", games_with_folds, seasons, carry=["fold"]
        )

    def _blocks(self, tables: FeatureTables, training_set: MatchupSet) -> FeatureBlocks:
        blocks = tables.blocks(training_set, segment="fold")
        validate_no_missing_features(blocks)
        return blocks

    def _fit(self, tables: FeatureTables, training_set: MatchupSet) -> WinModel:
        blocks = self._blocks(tables, training_set)
        c_grid = self.settings.c_grid
        if not blocks.segments:
            raise ValueError("cannot fit: there are no games in the training seasons")
        if self._searches:
            search_result = cross_validate(blocks, c_grid, self.settings.folds)
            return search_result.best_model(self.settings.select_by)
        scaler = blocks.scaler(blocks.segments, self.feature_names)
        return fit_models(blocks, [FitSpec(scaler, blocks.segments, c_grid[0])])[0]
