"""Input table schemas and their corresponding CSV headers."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

TOURNEY = "tourney"
REGULAR = "regular"
PHASES = (TOURNEY, REGULAR)

DELIVERIES_TABLE = "csv_deliveries"

# Natural key of a game: rows that match on these columns are duplicates.
GAME_KEY = ("phase", "season", "day_num", "w_team_id", "l_team_id")
RANKING_KEY = ("season", "ranking_day_num", "system_name", "team_id")

# CSV header names for one team's box-score counts: field goals, three-pointers and
# free throws made and attempted, offensive and defensive rebounds, assists, turnovers, steals,
# blocks and fouls.
COUNT_HEADERS = tuple("FGM FGA FGM3 FGA3 FTM FTA OR DR Ast TO Stl Blk PF".split())
COUNT_COLUMNS = tuple(header.lower() for header in COUNT_HEADERS)


class Field(NamedTuple):
    """An input table column. Keys are non-nullable; optional columns may be absent from a file."""

    name: str
    data_type: str
    header: str
    is_key: bool = False
    is_optional: bool = False


GAME_FIELDS = (
    Field("season", "int", "Season", is_key=True),
    Field("day_num", "int", "DayNum", is_key=True),
    Field("w_team_id", "bigint", "WTeamID", is_key=True),
    Field("w_score", "int", "WScore"),
    Field("l_team_id", "bigint", "LTeamID", is_key=True),
    Field("l_score", "int", "LScore"),
    Field("w_loc", "string", "WLoc"),
    Field("num_ot", "int", "NumOT"),
    *(
        Field(f"{side}_{header}".lower(), "int", side + header)
        for side in "WL"
        for header in COUNT_HEADERS
    ),
)
ENTRY_FIELDS = (
    Field("season", "int", "Season", is_key=True),
    Field("team_id", "bigint", "TeamID", is_key=True),
    Field("bracket_code", "string", "Seed"),
)
RANKING_FIELDS = (
    Field("season", "int", "Season", is_key=True),
    Field("ranking_day_num", "int", "RankingDayNum", is_key=True),
    Field("system_name", "string", "SystemName"),
    Field("team_id", "bigint", "TeamID", is_key=True),
    Field("ordinal_rank", "int", "OrdinalRank"),
)
REQUEST_FIELDS = (Field("matchup_id", "string", "ID"),)


def to_ddl(fields: Iterable[Field]) -> str:
    """Format the fields as a DDL schema string."""
    return ", ".join(f"{field.name} {field.data_type}" for field in fields)


TABLE_SCHEMAS = {
    "regular_games": to_ddl(GAME_FIELDS),
    "tourney_games": to_ddl(GAME_FIELDS),
    "tourney_entries": to_ddl(ENTRY_FIELDS),
    "team_rankings": to_ddl(RANKING_FIELDS),
    "matchup_requests": to_ddl(REQUEST_FIELDS),
    "teams": "team_id bigint, league_id bigint, team_name string",
    "game_updates": (
        "update_id bigint, issued_at timestamp_ntz, received_at timestamp_ntz, is_void boolean, "
        f"phase string, {to_ddl(GAME_FIELDS)}"
    ),
    DELIVERIES_TABLE: (
        "delivery_id bigint, input_kind string, delivered_at timestamp_ntz, file_text string"
    ),
}
