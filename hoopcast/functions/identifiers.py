"""Reading bracket codes such as ``Y16a`` and matchup ids such as ``2018_1101_1102``.

The expressions read the columns ``bracket_code`` and ``matchup_id``. Malformed text gives null or
false and never an error, so that one bad row cannot stop a job.
"""

# A code consists of a region character, a two-digit seed and an optional play-in suffix.
IS_VALID_CODE = "coalesce(substring(bracket_code, 2, 2) RLIKE '[0-9]{2}', false)"
SEED = f"if({IS_VALID_CODE}, try_cast(substring(bracket_code, 2, 2) AS int), NULL)"

# A season and two team ids, each length-limited to fit its type. Trailing parts are ignored.
_MATCHUP_PATTERN = r"r'\A *([0-9]{1,9}) *_ *([0-9]{1,18}) *_ *([0-9]{1,18}) *(?:_|\z)'"

IS_VALID_MATCHUP = f"coalesce(matchup_id RLIKE {_MATCHUP_PATTERN}, false)"
MATCHUP_PARTS = (
    f"try_cast(regexp_extract(matchup_id, {_MATCHUP_PATTERN}, 1) AS int) AS season",
    f"try_cast(regexp_extract(matchup_id, {_MATCHUP_PATTERN}, 2) AS bigint) AS team1_id",
    f"try_cast(regexp_extract(matchup_id, {_MATCHUP_PATTERN}, 3) AS bigint) AS team2_id",
)
MATCHUP_ID = "concat_ws('_', season, team1_id, team2_id)"
