"""Per-team, per-game efficiency metrics.

A null count or a zero denominator yields null, never infinity or NaN, so averages skip the game.
Implausible counts are used as is; ``operators.quality`` detects them.
"""

from __future__ import annotations

from hoopcast.schemas import COUNT_COLUMNS

# ``own`` is the team being measured and ``opp`` its opponent. A formula may reference counts and
# other formulas. A free-throw attempt uses 0.44 of a possession; 0.96 adjusts for team rebounds.
FORMULAS = {
    # Points, derived from made shots rather than the reported score.
    "pts": "2 * {own.fgm} + {own.fgm3} + {own.ftm}",
    # Possessions: the estimate for one team, and the mean of both teams' estimates.
    "side_pos": "0.96D * ({own.fga} + {own.to} + 0.44D * {own.fta} - {own.or})",
    "pos": "({own.side_pos} + {opp.side_pos}) / 2",
    # Offensive, defensive and net rating, in points per 100 possessions.
    "off_rtg": "try_divide(100 * {own.pts}, {own.pos})",
    "def_rtg": "{opp.off_rtg}",
    "net_rtg": "{own.off_rtg} - {own.def_rtg}",
    # Assists and turnovers per 100 plays.
    "shots": "{own.fga} + 0.44D * {own.fta}",
    "plays": "{own.shots} + {own.ast} + {own.to}",
    "astr": "try_divide(100 * {own.ast}, {own.plays})",
    "tor": "try_divide(100 * {own.to}, {own.plays})",
    # True shooting as a percentage; effective field-goal percentage and free-throw rate as fractions.
    "tsp": "try_divide(100 * {own.pts}, 2 * {own.shots})",
    "efgp": "try_divide({own.fgm} + 0.5D * {own.fgm3}, {own.fga})",
    "ftar": "try_divide({own.fta}, {own.fga})",
    # Offensive, defensive and total rebound rates, as fractions of available rebounds.
    "rebounds": "{own.or} + {own.dr}",
    "orp": "try_divide({own.or}, {own.or} + {opp.dr})",
    "drp": "try_divide({own.dr}, {own.dr} + {opp.or})",
    "rp": "try_divide({own.rebounds}, {own.rebounds} + {opp.rebounds})",
    # Net box-score contribution, and the team's share of it (PIE), which can fall outside [0, 1].
    "impact": (
        "{own.pts} + {own.fgm} + {own.ftm} - {own.fga} - {own.fta} + {own.dr} + 0.5D * {own.or}"
        " + {own.ast} + {own.stl} + 0.5D * {own.blk} - {own.pf} - {own.to}"
    ),
    "pie": "try_divide({own.impact}, {own.impact} + {opp.impact})",
}

# Metrics that depend on the foul count.
FOUL_DEPENDENT_METRICS = ("impact", "pie")

# Metric sets available as model features.
CORE_METRICS = ("pts", "pie")
EXTENDED_METRICS = ("pts", "net_rtg", "astr", "tor", "tsp", "efgp", "rp", "pie")
ALL_METRICS = tuple(
    "pts pos off_rtg def_rtg net_rtg astr tor tsp efgp ftar orp drp rp pie".split()
)


def metric_sql(name: str, own: str, opp: str) -> str:
    """Return SQL for a metric of the team whose count columns are prefixed with ``own``.

    For example, ``metric_sql("efgp", "w", "l")`` reads ``w_fgm``, ``w_fgm3`` and ``w_fga``.
    """
    if name in COUNT_COLUMNS:
        return f"bigint({own}_{name})"
    return (
        "("
        + FORMULAS[name].format(
            own=_ColumnPrefixer(own, opp), opp=_ColumnPrefixer(opp, own)
        )
        + ")"
    )


class _ColumnPrefixer:
    """Resolves the ``{own.x}`` and ``{opp.x}`` placeholders in a formula."""

    def __init__(self, own: str, opp: str) -> None:
        self._prefixes = (own, opp)

    def __getattr__(self, name: str) -> str:
        return metric_sql(name, *self._prefixes)
