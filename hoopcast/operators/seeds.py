"""Parsing and joining tournament seeds and matchup requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from hoopcast.functions.expressions import to_columns
from hoopcast.functions.identifiers import (
    IS_VALID_CODE,
    IS_VALID_MATCHUP,
    MATCHUP_PARTS,
    SEED,
)
from hoopcast.llm.bloom import attach_to_few
from hoopcast.operators.skew import Lookup, join_lookups


def parse_seeds(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and parse each bracket code into region, seed and play-in suffix."""
    return entries.distinct().selectExpr(
        "season",
        "team_id",
        "bracket_code",
        f"{IS_VALID_CODE} AS is_valid",
        f"if({IS_VALID_CODE}, substring(bracket_code, 1, 1), NULL) AS region_code",
        f"{SEED} AS seed",
        f"if({IS_VALID_CODE}, substring(bracket_code, 4), NULL) AS suffix",
    )


def get_seed_numbers(entries: DataFrame) -> DataFrame:
    """Return one ``seed`` per season and seeded team, so duplicate entries cannot fan out a join."""
    valid_entries = entries.where(IS_VALID_CODE)
    return valid_entries.groupBy("season", "team_id").agg(
        *to_columns(f"min({SEED}) AS seed")
    )


def build_seed_lookup(seeds: DataFrame) -> Lookup:
    """Build a seed lookup keyed by season and team, for joining to games or requests."""
    return Lookup.of(seeds, "season", "team_id")


def join_game_seeds(games: DataFrame, seeds: Lookup, how: str = "left") -> DataFrame:
    """Add ``w_seed`` and ``l_seed``. An inner join keeps only games between seeded teams."""
    return join_lookups(games, *_winner_loser_lookups(seeds), how=how)


def join_box_score_seeds(games: DataFrame, seeds: Lookup) -> DataFrame:
    """Like ``join_game_seeds``, but for wide rows: shuffle only games whose team may be seeded."""
    return reduce(attach_to_few, _winner_loser_lookups(seeds), games)


def fill_default_seed(df: DataFrame, default_seed: int) -> DataFrame:
    """Fill nulls in every ``*_seed`` column with ``default_seed``."""
    return df.fillna(
        default_seed, [name for name in df.columns if name.endswith("_seed")]
    )


def parse_matchup_ids(requests: DataFrame) -> DataFrame:
    """Flag each request with ``is_valid`` and parse valid ids into season and both team ids."""
    return requests.selectExpr(
        "matchup_id", f"{IS_VALID_MATCHUP} AS is_valid", *MATCHUP_PARTS
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests with their season and both team ids; duplicates are kept."""
    return parse_matchup_ids(requests).where("is_valid").drop("is_valid")


def join_matchup_seeds(
    matchups: DataFrame, seeds: Lookup, default_seed: int
) -> DataFrame:
    """Add ``team1_seed`` and ``team2_seed`` for the matchup's season; null if the season is null."""
    sides = ("team1", "team2")
    with_seeds = join_lookups(
        matchups, *(seeds.on("season", f"{s}_id", prefix=f"{s}_") for s in sides)
    )
    return with_seeds.selectExpr(
        *matchups.columns,
        *(
            f"if(season IS NULL, NULL, coalesce({s}_seed, {default_seed})) {s}_seed"
            for s in sides
        ),
    )


def _winner_loser_lookups(seeds: Lookup) -> list[Lookup]:
    return [seeds.on("season", f"{side}_team_id", prefix=f"{side}_") for side in "wl"]
