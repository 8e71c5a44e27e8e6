"""Build one row of model features per matchup: seeds, head-to-head rates, form and consensus rank.

Form and head-to-head rates use earlier seasons only. Seeds and ranks come from the matchup's own
season, so they leak future information for regular-season games.

Matchup rows go through only the final joins. Everything else, including the means used for
imputation, is computed on tables with one row per team or pair and season. A played game is joined
once and only then exploded into one row per team's perspective.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, product

from pyspark.sql import DataFrame

from hoopcast.functions.expressions import to_columns, in_seasons
from hoopcast.operators import form, head_to_head
from hoopcast.operators.blocks import FeatureBlocks, GameBlocks
from hoopcast.operators.cells import in_cells
from hoopcast.operators.scaling import Scaler
from hoopcast.operators.season_spans import explode_following_seasons, compute_per_span
from hoopcast.operators.seeds import filter_valid_requests
from hoopcast.operators.skew import HotKeys, Lookup, join_lookups, counted_hot_keys
from hoopcast.runtime import run_concurrently, shuffle_partitions
from hoopcast.settings import HORIZONS, Settings

MATCHUP_FEATURES = ("team1_seed", "team2_seed", "result_last", "result_mean")

# Requests with more distinct seasons than this (by approximate count) are first grouped into spans
# with identical history. This only distributes the work and never changes a feature value.
MAX_GATHERED_SEASONS = 128

# Maximum number of training games that share one copy of their teams' profiles.
GAMES_PER_CELL = 12_000

_PROFILE_KEY = ("season", "as_of", "team_id")


def profile_value_names(settings: Settings) -> list[str]:
    """Return the names of the values in a team's season profile: form metrics and rank."""
    return [*form.form_columns(settings), "ordinal_rank"]


def team_feature_names(settings: Settings) -> list[str]:
    """Return the profile feature names for both teams. These are the nullable features."""
    return [
        f"team{role}_{value}"
        for role in form.ROLES
        for value in profile_value_names(settings)
    ]


def feature_names(settings: Settings) -> list[str]:
    """Return all feature names in model order; 18 with the default settings."""
    return [*MATCHUP_FEATURES, *team_feature_names(settings)]


def seed_feature_name(role: int, default_seed: int) -> str:
    """Return the name ``FeatureTables.blocks`` uses for a seed with an alternative default."""
    return f"team{role}_seed_or_{default_seed}"


@dataclass(frozen=True)
class MatchupSet:
    """A set of matchups that need features. Missing values are imputed from within the set.

    Attributes:
        name: A one-word identifier, unique among the sets that share feature tables.
        rows: The matchups as ``first_id`` and ``second_id``. Seeds come from ``season``, and all
            other features are computed as of the start of season ``as_of``.
        carried: The columns of ``rows`` that are passed through alongside the features.
        seasons: A range covering every ``as_of``, used to skip reading other seasons.
        played: Whether these are completed games won by the first team. If so, a row with a
            ``result`` is produced from each team's perspective.
        far_flung: Whether the set may reference too many seasons to collect per team.
    """

    name: str
    rows: DataFrame
    carried: tuple[str, ...]
    seasons: range
    played: bool
    far_flung: bool = False

    @classmethod
    def from_games(
        cls, name: str, games: DataFrame, seasons: range, carry: Sequence[str] = ()
    ) -> MatchupSet:
        """Build a set from the games in ``seasons``, passing through any columns in ``carry``."""
        passthrough_cols = ("phase", "season", "day_num", *carry)
        key_exprs = _matchup_key_exprs("w_team_id", "l_team_id", as_of="season")
        rows = games.where(in_seasons(seasons)).selectExpr(
            *passthrough_cols, *key_exprs
        )
        return cls(name, rows, passthrough_cols, seasons, played=True)

    @classmethod
    def from_requests(cls, requests: DataFrame, settings: Settings) -> MatchupSet:
        """Build a set from the requests that have a valid id."""
        passthrough_cols = ("matchup_id", "season")
        key_exprs = _matchup_key_exprs(
            "team1_id", "team2_id", head_to_head.request_as_of_sql(settings)
        )
        rows = filter_valid_requests(requests).selectExpr(*passthrough_cols, *key_exprs)
        season_aggs = to_columns(
            "min(as_of)", "max(as_of)", "approx_count_distinct(season, 0.2D)"
        )
        min_as_of, max_as_of, n_seasons = rows.agg(*season_aggs).first()
        seasons = range(0) if min_as_of is None else range(min_as_of, max_as_of + 1)
        exceeds_season_limit = n_seasons > MAX_GATHERED_SEASONS
        return cls(
            "requests",
            rows,
            passthrough_cols,
            seasons,
            played=False,
            far_flung=exceeds_season_limit,
        )


def get_season_range(sets: Sequence[MatchupSet]) -> range:
    """Return a range covering every season for which the sets need features."""
    return range(
        min(matchups.seasons.start for matchups in sets),
        max(matchups.seasons.stop for matchups in sets),
    )


@dataclass(frozen=True)
class SeasonAggregates:
    """Per-season pair and team aggregates from which all matchup features are derived."""

    wins: DataFrame
    form: DataFrame
    ranks: DataFrame
    seeds: DataFrame

    @classmethod
    def of(
        cls, games: DataFrame, ranks: DataFrame, seeds: DataFrame, settings: Settings
    ) -> SeasonAggregates:
        """Build the aggregates from eligible games, consensus ranks and seed numbers."""
        return cls(
            head_to_head.meetings(games),
            form.aggregate_form_totals(games, settings),
            ranks,
            seeds,
        )

    def serving(self, seasons: range) -> SeasonAggregates:
        """Filter to the rows that features for the given seasons can depend on."""
        return replace(
            self,
            wins=self.wins.where(f"season < {seasons.stop - 1}"),
            form=self.form.where(f"season < {seasons.stop - 1}"),
            ranks=self.ranks.where(in_seasons(seasons)),
        )

    def team_turns(self, settings: Settings) -> DataFrame:
        """Return the ``as_of`` seasons in which the seed or profile of each team can change."""
        max_lookback = max(HORIZONS[name] or 0 for name in settings.horizons)
        return (
            explode_following_seasons(self.form, ["team_id"], 1, max_lookback + 1)
            .union(explode_following_seasons(self.ranks, ["team_id"], 0, 1))
            .union(explode_following_seasons(self.seeds, ["team_id"], 0, 1))
        )

    def pair_turns(self) -> DataFrame:
        """Return the ``as_of`` seasons in which each pair's head-to-head record can change."""
        return explode_following_seasons(self.wins, head_to_head.PAIR_KEY, 1, 2)


@dataclass(frozen=True)
class FeatureTables:
    """Lookup tables of head-to-head records and team profiles for one or more matchup sets."""

    pairs: Lookup
    profiles: Lookup
    settings: Settings

    @classmethod
    def covering(
        cls, sets: Sequence[MatchupSet], totals: SeasonAggregates, settings: Settings
    ) -> FeatureTables:
        """Build the tables for all the sets together, reading history only once."""
        totals = totals.serving(get_season_range(sets))
        pair_records, profiles = run_concurrently(
            totals.wins.sparkSession,
            [
                partial(_build_pair_lookup, sets, totals, settings),
                lambda: Lookup.of(
                    build_team_profiles(sets, totals, settings), *_PROFILE_KEY
                ),
            ],
        )
        return cls(pair_records, profiles, settings)

    def features(self, matchups: MatchupSet) -> DataFrame:
        """Return the features of one of the sets, with missing values imputed."""
        return self.join(matchups, self.fills(matchups))

    def fills(self, matchups: MatchupSet) -> Lookup:
        """Return a set's per-season imputation values; see ``summarize_missing_features``."""
        sorted_fills_expr = (
            "sort_array(collect_list(struct(position, fill_value))).fill_value"
        )
        fills = (
            summarize_missing_features(self.profiles.table, matchups, self.settings)
            .groupBy(*to_columns("season AS as_of"))
            .agg(*to_columns(f"{sorted_fills_expr} AS fills"))
        )
        return Lookup.of(fills, "as_of")

    def join(self, matchups: MatchupSet, fills: Lookup | None = None) -> DataFrame:
        """Join features onto any covered matchups. Without ``fills``, missing values stay null."""
        lookups = [
            self.pairs,
            self.profiles.on("season", "as_of", "first_id", prefix="first_"),
            self.profiles.on("season", "as_of", "second_id", prefix="second_"),
            *([fills] if fills else []),
        ]
        joined = join_lookups(
            matchups.rows, *lookups, find_hot=partial(self._hot_keys, matchups)
        )
        return build_feature_rows(
            joined, matchups, self.settings, filled=fills is not None
        )

    def blocks(
        self, games: MatchupSet, segment: str, other_seeds: Sequence[int] = ()
    ) -> FeatureBlocks:
        """Store the ``features`` of played games as training blocks, split by column ``segment``.

        Each default seed in ``other_seeds`` adds a feature per team, named by ``seed_feature_name``.
        """
        rates_sql = ", ".join(
            rate
            for side in ("first", "second")
            for rate in head_to_head.pair_rate_exprs(
                f"{side}_id = low_id", self.settings
            ).values()
        )
        games_with_rates = self._with_records(games).selectExpr(
            *("as_of", "high_id", "first_id", "second_id"),
            f"bigint({segment}) AS segment",
            f"array({rates_sql}) AS rates",
        )
        assign_cells = partial(
            in_cells, games_with_rates, ["as_of", "high_id"], GAMES_PER_CELL
        )
        cells, fills = run_concurrently(
            games_with_rates.sparkSession, [assign_cells, partial(self.fills, games)]
        )
        cell_teams = cells.selectExpr(
            "cell",
            "as_of",
            "as_of AS season",
            "explode(array(first_id, second_id)) AS team_id",
        )
        cell_profiles = cell_teams.distinct().join(
            self.profiles.hinted(), list(_PROFILE_KEY), "left"
        )
        roles = form.ROLES if self.settings.as_written else form.ROLES[:1]
        exprs_by_role = {
            role: _team_feature_exprs(role, self.settings)
            | {
                seed_feature_name(role, seed): f"double(coalesce(seed, {seed}))"
                for seed in other_seeds
            }
            for role in form.ROLES
        }
        values_sql = ", ".join(
            value for role in roles for value in exprs_by_role[role].values()
        )
        # Played games span a bounded range of seasons, so the fills are small enough to broadcast.
        team_features = cell_profiles.join(
            fills.table.hint("broadcast"), "as_of", "left"
        ).selectExpr("cell", "as_of", "team_id", f"array({values_sql}) AS values")
        names = dict.fromkeys([*MATCHUP_FEATURES, *chain(*exprs_by_role.values())])
        return GameBlocks(cells.drop("high_id"), team_features, list(names))

    def scaled(self, games: MatchupSet) -> DataFrame:
        """Return the ``features`` of a set of played games, each scaled by its range in that set.

        Every team appears in both roles, so team feature ranges are computed directly from the
        profiles, and the games are joined to the profiles only once.
        """
        settings, fills = self.settings, self.fills(games)
        feature_exprs = {
            n: sql
            for role in form.ROLES
            for n, sql in _team_feature_exprs(role, settings).items()
        }
        team_features = (
            self.profiles.table.where(f"{_usage_count_column(games, 1)} > 0")
            .join(fills.table.hint("broadcast"), "as_of", "left")
            .selectExpr(*(f"{sql} AS {name}" for name, sql in feature_exprs.items()))
        )
        pair_features = (
            self._with_records(games)
            .selectExpr("*", "explode(array(first_id, second_id)) AS team1_id")
            .selectExpr(*head_to_head.pair_rate_columns("team1_id = low_id", settings))
        )
        fit_jobs = (
            partial(Scaler.fit, df, df.columns) for df in (team_features, pair_features)
        )
        ranges = {
            r.feature: r
            for s in run_concurrently(team_features.sparkSession, fit_jobs)
            for r in s.ranges
        }
        scaler = Scaler(tuple(ranges[name] for name in feature_names(settings)))
        return scaler.transform(self.join(games, fills))

    def _with_records(self, matchups: MatchupSet) -> DataFrame:
        pairs = self.pairs
        find_hot = partial(
            counted_hot_keys, pairs.table, pairs.keys, count="n_matchups"
        )
        return join_lookups(matchups.rows, pairs, find_hot=find_hot)

    def _hot_keys(self, matchups: MatchupSet) -> HotKeys:
        """Find the hot keys of all four joins from the counts already stored in the tables."""
        usage_expr = " + ".join(
            _usage_count_column(matchups, role) for role in form.ROLES
        )
        rows_per_matchup = 2 if matchups.played else 1
        team_counts = self.profiles.table.selectExpr(
            *_PROFILE_KEY, f"({usage_expr}) / {rows_per_matchup} AS count"
        )
        season_counts = team_counts.groupBy("as_of").agg(
            *to_columns("sum(count) / 2 AS count")
        )
        total = season_counts.selectExpr("coalesce(sum(count), 0)").first()[0]
        return {
            **counted_hot_keys(self.pairs.table, self.pairs.keys, total, "n_matchups"),
            **counted_hot_keys(team_counts, _PROFILE_KEY, total),
            **counted_hot_keys(season_counts, ["as_of"], total),
        }


def build_feature_rows(
    known: DataFrame, matchups: MatchupSet, settings: Settings, filled: bool = False
) -> DataFrame:
    """Build feature columns from matchups joined to their pair record and both team profiles.

    If ``filled`` is true, missing values are imputed and ``known`` must also contain the season's
    ``fills`` column.
    """
    as_listed_expr = "explode(array(true, false))" if matchups.played else "true"
    seed_exprs = [
        f"coalesce({_role_column_sql(role, 'seed')}, {settings.default_seed}) AS team{role}_seed"
        for role in form.ROLES
    ]
    profile_exprs = [
        f"{_role_column_sql(role, _profile_column(role, settings))} AS team{role}"
        for role in form.ROLES
    ]
    value_names = profile_value_names(settings)
    team_feature_exprs = []
    for position, (role, name) in enumerate(product(form.ROLES, value_names)):
        raw_expr = f"team{role}[{value_names.index(name)}]"
        feature_expr = (
            f"coalesce({raw_expr}, fills[{position}])" if filled else raw_expr
        )
        team_feature_exprs.append(f"{feature_expr} AS team{role}_{name}")
    return (
        known.selectExpr("*", f"{as_listed_expr} AS as_listed")
        .selectExpr("*", *profile_exprs)
        .selectExpr(
            *matchups.carried,
            *(
                f"{_role_column_sql(role, 'id')} AS team{role}_id"
                for role in form.ROLES
            ),
            *(["double(as_listed) AS result"] if matchups.played else []),
            *seed_exprs,
            *head_to_head.pair_rate_columns(
                f"{_role_column_sql(1, 'id')} = low_id", settings
            ),
            *team_feature_exprs,
        )
    )


def build_team_profiles(
    sets: Sequence[MatchupSet], totals: SeasonAggregates, settings: Settings
) -> DataFrame:
    """Return the seed, profile and per-set usage counts of every team and season in the sets.

    The values listed by ``profile_value_names`` are packed into one array, which keeps rows narrow
    regardless of the number of metrics.
    """
    appearances = _count_team_appearances(sets)
    build_profiles = partial(_profiles, totals=totals, settings=settings)
    if any(matchups.far_flung for matchups in sets):
        return compute_per_span(
            appearances,
            ["season", "as_of"],
            totals.team_turns(settings),
            build_profiles,
        )
    return build_profiles(appearances)


def summarize_missing_features(
    profiles: DataFrame, matchups: MatchupSet, settings: Settings
) -> DataFrame:
    """Return a set's missing row count and imputation mean per season and team feature.

    The mean is taken over feature rows, so each profile is weighted by how often it appears. It is
    clamped to the observed range so that rounding errors cannot make a constant feature vary.
    """
    team1_profile, team2_profile = (
        _profile_column(role, settings) for role in form.ROLES
    )
    team1_count, team2_count = (
        _usage_count_column(matchups, role) for role in form.ROLES
    )
    weight_expr = f"if(position < {len(profile_value_names(settings))}, {team1_count}, {team2_count}) AS weight"
    mean_expr = "try_divide(sum(weight * value), sum(if(value IS NULL, 0, weight)))"
    return (
        profiles.where(f"{team1_count} + {team2_count} > 0")
        .selectExpr(
            "*",
            f"posexplode(concat({team1_profile}, {team2_profile})) AS (position, value)",
        )
        .selectExpr("as_of AS season", "position", "value", weight_expr)
        .where("weight > 0")
        .groupBy("season", "position")
        .agg(
            *to_columns(
                f"array{tuple(team_feature_names(settings))}[position] AS feature",
                "sum(weight) AS row_count",
                "sum(if(value IS NULL, weight, 0)) AS missing_rows",
                f"least(greatest({mean_expr}, min(value)), max(value)) AS fill_value",
            )
        )
    )


def _profiles(
    wanted: DataFrame, totals: SeasonAggregates, settings: Settings
) -> DataFrame:
    """Add seed and profile columns to ``wanted``.

    ``wanted`` must be unique on ``_PROFILE_KEY`` and have few rows per team. A single shuffle
    collects those rows together with the team's history, a few entries per season played.
    """
    sources = dict(
        wanted=wanted, totals=totals.form, ranks=totals.ranks, seeds=totals.seeds
    )
    struct_dfs = (
        df.selectExpr("team_id", f"struct(* EXCEPT (team_id)) AS {name}")
        for name, df in sources.items()
    )
    team_history = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)
        # Use a fixed partition count: these partitions are small only until exploded by season.
        .repartition(shuffle_partitions(wanted.sparkSession), "team_id")
        .groupBy("team_id")
        .agg(*to_columns(*(f"collect_list({name}) AS {name}" for name in sources)))
        .selectExpr(
            "*",
            "map_from_entries(ranks) AS rank_in",
            "map_from_entries(seeds) AS seed_in",
        )
        .selectExpr("team_id", "totals", "rank_in", "seed_in", "inline(wanted)")
        .selectExpr("*", "rank_in[as_of] AS ordinal_rank", "seed_in[season] AS seed")
        .drop("rank_in", "seed_in")
        .withColumnRenamed("season", "named_season")
    )
    rank_expr = (
        "if(games > 0, ordinal_rank, NULL)" if settings.as_written else "ordinal_rank"
    )
    profile_exprs = {}
    for role in form.ROLES:
        form_cols = [
            form.role_column(n, role, settings) for n in form.form_columns(settings)
        ]
        profile_exprs[_profile_column(role, settings)] = (
            f"array({', '.join(form_cols)}, {rank_expr})"
        )
    return form.with_form(team_history, settings).selectExpr(
        "named_season AS season",
        *wanted.drop("season").columns,
        "seed",
        *(f"{expr} AS {name}" for name, expr in profile_exprs.items()),
    )


def _build_pair_lookup(
    sets: Sequence[MatchupSet], totals: SeasonAggregates, settings: Settings
) -> Lookup:
    """Build a lookup of the ``head_to_head.pair_records`` that the sets need."""

    def build_records(wanted: DataFrame) -> Lookup:
        return head_to_head.pair_records(totals.wins, wanted, settings)

    key = ("as_of", *head_to_head.PAIR_KEY)
    pairs = reduce(DataFrame.union, (matchups.rows.select(*key) for matchups in sets))
    if not any(matchups.far_flung for matchups in sets):
        return build_records(pairs)
    pair_counts = pairs.groupBy(*key).agg(*to_columns("count(*) AS n_matchups"))
    records = compute_per_span(
        pair_counts,
        ["as_of"],
        totals.pair_turns(),
        lambda spans: build_records(spans).table.drop("n_matchups"),
    )
    return Lookup.of(records, *key)


def _count_team_appearances(sets: Sequence[MatchupSet]) -> DataFrame:
    """Count each team's feature rows as team 1 and as team 2, per season and set."""
    explode_teams_expr = "posexplode(array(first_id, second_id)) AS (position, team_id)"
    appearance_dfs, count_exprs = [], []
    for set_index, matchups in enumerate(sets):
        appearance_dfs.append(
            matchups.rows.selectExpr(
                "season", "as_of", f"{set_index} AS source", explode_teams_expr
            )
        )
        for role in form.ROLES:
            in_role = "true" if matchups.played else f"position = {role - 1}"
            count_exprs.append(
                f"count_if(source = {set_index} AND {in_role}) AS {_usage_count_column(matchups, role)}"
            )
    return (
        reduce(DataFrame.union, appearance_dfs)
        .groupBy(*_PROFILE_KEY)
        .agg(*to_columns(*count_exprs))
    )


def _team_feature_exprs(role: int, settings: Settings) -> dict[str, str]:
    """Return SQL for each team feature of ``role``, given a row with the profile and ``fills``."""
    names = profile_value_names(settings)
    profile_col = _profile_column(role, settings)
    offset = (role - 1) * len(names)
    return {f"team{role}_seed": f"double(coalesce(seed, {settings.default_seed}))"} | {
        f"team{role}_{name}": f"coalesce({profile_col}[{index}], fills[{offset + index}])"
        for index, name in enumerate(names)
    }


def _usage_count_column(matchups: MatchupSet, role: int) -> str:
    return f"{matchups.name}_as_team{role}"


def _profile_column(role: int, settings: Settings) -> str:
    return form.role_column("profile", role, settings)


def _matchup_key_exprs(first_col: str, second_col: str, as_of: str) -> list[str]:
    key_exprs = [
        f"{first_col} AS first_id",
        f"{second_col} AS second_id",
        f"{as_of} AS as_of",
    ]
    return key_exprs + head_to_head.pair_key_exprs(first_col, second_col)


def _role_column_sql(role: int, column: str) -> str:
    """Return SQL for a column of the team that has ``role`` (1 or 2) in the row's perspective."""
    listed, swapped = ("first", "second") if role == 1 else ("second", "first")
    return f"if(as_listed, {listed}_{column}, {swapped}_{column})"
