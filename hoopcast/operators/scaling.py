"""Min-max feature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from hoopcast.functions.expressions import double_literal

# Added to every range, so that a constant feature scales to 0.
RANGE_EPSILON = 1e-14


class FeatureRange(NamedTuple):
    """A feature's minimum and maximum; both are None if it has no non-null values."""

    feature: str
    min_value: float | None
    max_value: float | None

    @property
    def width(self) -> float | None:
        """The scaling denominator: the range plus ``RANGE_EPSILON``."""
        return (
            None
            if self.min_value is None
            else self.max_value - self.min_value + RANGE_EPSILON
        )

    @property
    def scaled(self) -> str:
        """SQL for the scaled feature. Values outside the range are not clipped."""
        return f"(({self.feature} - {double_literal(self.min_value)}) / {double_literal(self.width)})"


@dataclass(frozen=True)
class Scaler:
    """A min-max scaler holding one range per feature, in feature order."""

    ranges: tuple[FeatureRange, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute the feature ranges of ``df`` in a single aggregation, ignoring nulls."""
        bounds = df.selectExpr(
            *(
                f"array(double(min({name})), double(max({name}))) AS {name}"
                for name in features
            )
        ).first()
        return cls(tuple(FeatureRange(name, *bounds[name]) for name in features))

    @property
    def features(self) -> list[str]:
        """The feature names."""
        return [r.feature for r in self.ranges]

    def renamed(self, features: Sequence[str]) -> Scaler:
        """Return a scaler with the same ranges and new feature names, matched by position."""
        pairs = zip(self.ranges, features, strict=True)
        return Scaler(tuple(r._replace(feature=name) for r, name in pairs))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its scaled value; other columns pass through."""
        scaled_exprs = {r.feature: f"{r.scaled} AS {r.feature}" for r in self.ranges}
        return df.selectExpr(*(scaled_exprs.get(name, name) for name in df.columns))
