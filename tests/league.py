"""Builders for small test leagues. All teams, games and files are synthetic, even corrupt ones."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hoopcast.schemas import (
    COUNT_COLUMNS,
    GAME_FIELDS,
    RANKING_FIELDS,
    TABLE_SCHEMAS,
    Field,
)

GUEST_TEAM_ID = 1000
TEAMS = [*range(1101, 1116), 5_000_000_001]
NEWCOMER, ABSENTEE, NEVER_PLAYS = 1114, 1115, 1199
NOON = datetime(2018, 3, 10, 12)

# Box scores totaling 80, 70 and 60 points, respectively.
HIGH_BOX_SCORE = dict(
    zip(COUNT_COLUMNS, (30, 60, 8, 20, 12, 25, 10, 25, 15, 14, 7, 4, 16))
)
MID_BOX_SCORE = dict(
    zip(COUNT_COLUMNS, (26, 58, 7, 19, 11, 20, 8, 24, 13, 12, 6, 2, 18))
)
LOW_BOX_SCORE = dict(
    zip(COUNT_COLUMNS, (22, 55, 6, 18, 10, 25, 12, 20, 10, 16, 5, 2, 20))
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Convert rows to an Arrow table using a DDL schema like ``"season int, team_id bigint"``."""
    columns = (column.split() for column in schema.split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((n, _ARROW_TYPES[t]) for n, t in columns)
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_game(
    season,
    day_num,
    winner,
    loser,
    won_with=HIGH_BOX_SCORE,
    lost_with=LOW_BOX_SCORE,
    **overrides,
) -> dict:
    """Build a game row with scores derived from its box scores, then apply ``overrides``."""
    row = {"season": season, "day_num": day_num, "w_loc": "N", "num_ot": 0}
    for side, team, box in (("w", winner, won_with), ("l", loser, lost_with)):
        row[f"{side}_team_id"] = team
        row[f"{side}_score"] = 2 * box["fgm"] + box["fgm3"] + box["ftm"]
        row.update({f"{side}_{name}": value for name, value in box.items()})
    return {**row, **overrides}


def make_entry(season, team_id, code) -> dict:
    return {"season": season, "team_id": team_id, "bracket_code": code}


def make_ranking(season, day, system, team_id, rank) -> dict:
    return dict(
        zip((f.name for f in RANKING_FIELDS), (season, day, system, team_id, rank))
    )


def requests(*ids: str | None) -> list[dict]:
    return [{"matchup_id": matchup_id} for matchup_id in ids]


def make_update_message(
    update_id, game, hours=0.0, delay=60.0, void=False, phase="regular"
) -> dict:
    """Build a game update issued ``hours`` after noon and received ``delay`` seconds later."""
    issued_at = NOON + timedelta(hours=hours)
    payload = {f.name: game[f.name] for f in GAME_FIELDS if f.is_key or not void}
    timestamps = {
        "issued_at": issued_at,
        "received_at": issued_at + timedelta(seconds=delay),
    }
    return {
        "update_id": update_id,
        "is_void": void,
        "phase": phase,
        **timestamps,
        **payload,
    }


def make_delivery(delivery_id, kind, text, hours=0) -> dict:
    timestamp = NOON + timedelta(hours=hours)
    return {
        "delivery_id": delivery_id,
        "input_kind": kind,
        "delivered_at": timestamp,
        "file_text": text,
    }


def to_csv_text(
    rows: list[dict], fields: tuple[Field, ...], line_end: str = "\n"
) -> str:
    """Serialize rows as well-formed CSV with the given columns."""

    def format_cell(value) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    lines = [
        [f.header for f in fields],
        *([format_cell(row[f.name]) for f in fields] for row in rows),
    ]
    return "".join(",".join(line) + line_end for line in lines)


def make_edge_case_league() -> dict[str, list[dict]]:
    """Generate 17 seasons of two small leagues, covering the edge cases that jobs must handle."""
    rng = random.Random(7)
    regular = []
    tourney = []
    entries = []
    rankings = []
    for season in range(2002, 2019):
        inactive_teams = (
            {NEWCOMER} if season < 2016 else {ABSENTEE} if season < 2018 else set()
        )
        active_teams = [team for team in TEAMS if team not in inactive_teams]
        entrants = rng.sample(active_teams, 12)
        for seed_index, team in enumerate(sorted(entrants)):
            entries.append(
                make_entry(season, team, f"{rng.choice('WXYZ')}{seed_index + 1:02d}")
            )
        for day in range(0, 132, 2):
            matchup = rng.sample(active_teams, 2)
            host = rng.choice(active_teams)
            regular.append(_make_random_game(rng, season, day, *matchup))
            if day % 4:
                regular.append(_make_random_game(rng, season, day, host, GUEST_TEAM_ID))
        if season not in (2009, 2018):
            tourney += [
                _make_random_game(rng, season, d, *rng.sample(entrants, 2))
                for d in range(134, 148)
            ]
        for system, day, team in itertools.product(
            ("ALL", "all", 'Öl, "x"'), (40, 133), active_teams
        ):
            rank = 20 * TEAMS.index(team) + rng.randint(1, 30)
            if (team, season) != (1105, 2012):
                rankings.append(make_ranking(season, day, system, team, rank))

    zero_box_score = dict.fromkeys(COUNT_COLUMNS, 0)
    regular += [
        make_game(2010, 1, 1101, 1101),
        make_game(2017, 1, 1101, 1101),
        make_game(2011, 1, 1102, 1103, zero_box_score, zero_box_score, w_score=2),
        make_game(
            2016,
            1,
            1102,
            1103,
            **{f"{side}_{name}": None for side in "wl" for name in COUNT_COLUMNS},
        ),
        make_game(2017, 1, 1102, 1103, l_pf=None, w_loc=None),
        make_game(2017, 1, 1103, 1102, w_fgm=70, w_blk=-1, w_loc=" h"),
        make_game(2012, 1, 1104, 1105, MID_BOX_SCORE, MID_BOX_SCORE),
        make_game(2002, 1, 1104, 1105, w_fgm=2**31 - 1, w_or=2**31 - 1, l_dr=2**31 - 1),
        make_game(2015, 1, 1198, 1106, w_fgm=None),
        make_game(2**31 - 1, -(2**31), 1101, 1102),
        {**tourney[-1], "num_ot": 2},
        *[make_game(2013, 1, 1107, 1108)] * 300,
        *[make_game(2014, 1, 1108, 1107)] * 2,
    ]
    tourney += [tourney[-1], tourney[30]]
    tourney += [
        make_game(2017, 150, GUEST_TEAM_ID, 1101),
        make_game(2017, 151, 1101, GUEST_TEAM_ID),
    ]
    edge_case_codes = [None, "", " W01", "w02", "Wxx", "W1", "😀07", "W٠١", "Z99"]
    entries += [
        entries[-1],
        entries[100],
        make_entry(2018, NEVER_PLAYS, "W01a"),
        make_entry(2018, 1196, "W01b (replaces a withdrawn team)"),
        *(
            make_entry(2018, team, code)
            for team, code in enumerate(edge_case_codes, start=1180)
        ),
    ]
    rankings += [
        *(
            make_ranking(2018, 1, name, NEVER_PLAYS, 351)
            for name in ("ALL", 'Öl, "x"', "ALL ", None)
        ),
        make_ranking(2002, 1, "ALL ", 1101, 352),
        make_ranking(2017, 133, "ALL", 1101, 300),
        make_ranking(2017, 140, "ALL", 1102, None),
        make_ranking(2017, 140, "ALL", 1103, 1),
        make_ranking(2017, 133, "EMPTY", 1101, None),
        *rankings[-5:],
    ]
    pairs = itertools.combinations([*TEAMS[:-1], 1196, NEVER_PLAYS], 2)
    matchup_ids = [f"2018_{low}_{high}" for low, high in pairs]
    matchup_ids += ["2018_1101_1102"] * 60 + [
        "2018_1102_1101",
        "2018_1101_1101",
        "2018_1000_1000",
    ]
    matchup_ids += [
        "2018_1000_1103",
        "2018_1101_5000000001",
        "2018_7_8",
        "2017_1101_1102",
        "0_1_2",
    ]
    matchup_ids += [
        "2003_1101_1102",
        "2021_1101_1102",
        "999999999_1101_1102",
        "2018_01103_1104",
    ]
    matchup_ids += [" 2018 _ 1103 _ 1105 ", '2018_1103_1106_a,"b"', "2018_1103_1107_"]
    matchup_ids += [
        None,
        "",
        "2018_1101",
        "2018__1102",
        "2018_1101_x",
        "-2018_1_2",
        "2018_1_2\t",
    ]
    matchup_ids += ["2018_1_" + "9" * 19, "1234567890_1_2", "2018_١_2"]
    teams = [
        {
            "team_id": team,
            "league_id": None if team in (GUEST_TEAM_ID, 1113) else team % 2,
            "team_name": "Ås " if team % 3 else None,
        }
        for team in (GUEST_TEAM_ID, *TEAMS, *range(1180, 1200))
    ]
    rng.shuffle(regular)
    return {
        "regular_games": regular,
        "tourney_games": tourney,
        "tourney_entries": entries,
        "team_rankings": rankings,
        "matchup_requests": requests(*matchup_ids),
        "teams": teams,
        "game_updates": _make_edge_case_messages(rng, regular, tourney),
        "csv_deliveries": _make_edge_case_deliveries(regular, tourney, rankings),
    }


def _make_random_game(rng: random.Random, season: int, day: int, *teams: int) -> dict:
    team_scores = []
    for team in teams:
        box = {
            name: value + rng.randint(-2, 4) for name, value in MID_BOX_SCORE.items()
        }
        box["fgm"] += (
            rng.randint(0, 6) - (TEAMS.index(team) if team in TEAMS else 20) // 3
        )
        team_scores.append((2 * box["fgm"] + box["fgm3"] + box["ftm"], team, box))
    (_, loser, loser_box), (_, winner, winner_box) = sorted(team_scores)
    return make_game(
        season, day, winner, loser, winner_box, loser_box, w_loc=rng.choice("HAN")
    )


def _make_edge_case_messages(
    rng: random.Random, regular: list[dict], tourney: list[dict]
) -> list[dict]:
    messages = [
        make_update_message(
            update_id,
            {**rng.choice(regular[:25]), "w_fgm": rng.choice([None, 20, 40])},
            hours=rng.choice([-13, 0, 0, 11.999, 12, 14.5]),
            delay=rng.choice([-0.25, 5.000001, 3600, 3600.5, 400_000]),
            void=rng.random() < 0.3,
        )
        for update_id in range(60)
    ]
    messages += [
        make_update_message(60, tourney[-1], phase="tourney", void=True),
        make_update_message(61, tourney[0], phase="Tourney"),
        make_update_message(62, make_game(2018, 1, 77, 78)),
        make_update_message(63, make_game(2015, 1, 1198, 1106), void=True),
        make_update_message(64, make_game(2018, 3, 79, 80), void=True),
        *messages[:9],
    ]
    rng.shuffle(messages)
    return messages


def _make_edge_case_deliveries(
    regular: list[dict], tourney: list[dict], rankings: list[dict]
) -> list[dict]:
    # The malformed lines below are synthetic and exercise the loaders' error handling.
    ranking_header = "Season,RankingDayNum,SystemName,TeamID,OrdinalRank"
    lines = [
        ranking_header,
        "2017,133,ALL,1101,9",
        '"2017","133","ALL","1101","7"',
        '2017,133,"NA",1102,NaN',
        '2017,133,"",1102,""',
        "2017,133, ALL ,-1102,-007",
        '2017,133,"a ""b"", c",1102,3',
        '2017,133,"""",1102,3',
        '2017,133,"open,1102,3',
        '2017,133,in"side,1102,3',
        '2017,133,"shut"x,1102,3',
        "2017,133,ALL,1102",
        "2017,133,ALL,1102,3,",
        "2017,133,ALL,1102,3\r\r",
        "2017,133,A\rB\u2028C,1102,3",
        *(
            f"2017,133,ALL,1102,{n}"
            for n in ("+3", " 3", "3.0", "1e1", "٣", "-", 2**31, -(2**31))
        ),
        f"2017,133,ALL,{2**63},3",
        "NA,133,ALL,1102,x",
        ",133,ALL,1102,3",
        " ",
        ranking_header,
        '2017,133,"' + 'long, ""name"" ' * 5000 + '",1102,3',
    ]
    updated_ranking = {**rankings[0], "ordinal_rank": 77}
    files = [
        ("regular", to_csv_text(regular[:40], GAME_FIELDS)),
        (
            "regular",
            "\ufeff" + to_csv_text(regular[30:50], GAME_FIELDS[::-1], "\r\n")[:-20],
        ),
        ("regular", to_csv_text(regular[:3], GAME_FIELDS[:-1])),
        (
            "tourney",
            to_csv_text([tourney[0], {**tourney[1], "day_num": None}], GAME_FIELDS),
        ),
        ("rankings", "\n".join(lines)),
        (
            "rankings",
            "\r\n\n"
            + ranking_header
            + "\n\n2017,133,ALL,1101,12\n2017,133,ALL,1103,\n",
        ),
        ("rankings", to_csv_text([updated_ranking], RANKING_FIELDS)),
        (
            "rankings",
            to_csv_text([{**updated_ranking, "ordinal_rank": 88}], RANKING_FIELDS),
        ),
        ("rankings", ranking_header.lower() + "\n2017,133,ALL,1101,1"),
        ("rankings", '"' + ranking_header + "\n2017,133,ALL,1101,1"),
        (
            "entries",
            'Note,"TeamID",Seed,Season\nx,1,Y16a,2018\n,2,Wxx,2018\n,3,,2018\n,,Wxx,2018',
        ),
        (
            "requests",
            'ID,Pred\n2018_1_2,0.5\n 2018_1_2_x ,\n"2018_1_2_a,b",\n2018_1,0.5\nNA,1\n',
        ),
        ("requests", "ID\n\ufeff2018_1_2\n2018_1_2\n2018_1_2"),
        ("requests", "ID\n"),
        ("requests", "\ufeff"),
        ("entries", ""),
        ("tourney", None),
        ("Rankings", ranking_header + "\n2017,133,ALL,1101,1"),
    ]
    return [
        make_delivery(n, kind, text, hours=-(n // 6))
        for n, (kind, text) in enumerate(files, 1)
    ]
