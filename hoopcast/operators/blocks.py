"""Training rows packed into small matrix blocks for iterative, multi-pass jobs."""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hoopcast.functions.expressions import to_columns
from hoopcast.operators.scaling import FeatureRange, Scaler
from hoopcast.runtime import materialize

BYTES_PER_TASK = 128 * 1024 * 1024
# Number of games in a cell that are expanded into feature rows at a time.
GAMES_PER_MATRIX = 4_000

_BLOCK_SCHEMA = (
    "segment bigint, size bigint, lows array<double>, highs array<double>, sums array<double>, "
    "matrix binary"
)


class FeatureBlock(NamedTuple):
    """A batch of rows from one segment: the labels and one array of values per feature."""

    segment: int
    labels: np.ndarray
    columns: dict[str, np.ndarray]


ContributionFn = Callable[[FeatureBlock], Iterable[tuple[int, np.ndarray]]]
# Deserializes a stored block into matrices: one row of labels, then one row per feature.
UnpackFn = Callable[[pa.Buffer], Iterable[np.ndarray]]


class FeatureBlocks:
    """Labelled, unscaled feature rows, materialized once in shared storage and split by segment.

    A segment is a fold or a season. Models trained on different segments, features and scales can
    share both the stored rows and each pass over them. The driver holds only summary statistics,
    with one entry per segment and feature.
    """

    def __init__(
        self, rows: DataFrame, features: Sequence[str], segment: str = "0"
    ) -> None:
        packed = map_matrices(
            rows, [segment, "result", *features], _pack_features, _BLOCK_SCHEMA
        )
        self._store(packed, features, partial(_unpack, len(features)))

    def _store(
        self, packed: DataFrame, features: Sequence[str], unpack: UnpackFn
    ) -> None:
        self.features, self._unpack = list(features), unpack
        blocks_df = materialize(packed)
        self._summary = (
            blocks_df.selectExpr("*", "posexplode(sums) AS (position, total)")
            .groupBy("segment", "position")
            .agg(
                *to_columns(
                    "sum(size) AS size",
                    "min(lows[position]) AS low",
                    "max(highs[position]) AS high",
                    "sum(total) AS total",
                )
            )
            .collect()
        )
        self.segments = frozenset(entry.segment for entry in self._summary)
        matrix_bytes = 8 * (len(features) + 1) * self.row_count(self.segments)
        parallelism = packed.sparkSession.sparkContext.defaultParallelism
        self._blocks = blocks_df.coalesce(
            max(parallelism, matrix_bytes // BYTES_PER_TASK)
        )

    def row_count(self, segments: Collection[int]) -> int:
        """Return the number of rows in the given segments."""
        return sum(entry.size for entry in self._entries(segments, self.features[0]))

    def incomplete_features(
        self, segments: Collection[int], features: Sequence[str]
    ) -> list[str]:
        """Return the features that contain nulls in the given segments."""
        return [name for name in features if np.isnan(self._total(segments, name))]

    def mean(self, segments: Collection[int], feature: str) -> float:
        """Return the mean of a feature over the given segments."""
        return self._total(segments, feature) / self.row_count(segments)

    def scaler(self, segments: Collection[int], features: Sequence[str]) -> Scaler:
        """Build a scaler from each feature's min and max over the given segments."""
        ranges = []
        for name in features:
            entries = self._entries(segments, name)
            low = min(e.low for e in entries)
            high = max(e.high for e in entries)
            ranges.append(FeatureRange(name, low, high))
        return Scaler(tuple(ranges))

    def sum_over(self, contributions: ContributionFn) -> dict[int, np.ndarray]:
        """Sum vectors by ID over all blocks, pre-aggregating within each task before the shuffle."""
        sum_partition = partial(
            _sum_contributions, contributions, self.features, self._unpack
        )
        sums = (
            self._blocks.select("segment", "matrix")
            .mapInArrow(sum_partition, "vector bigint, slot bigint, value double")
            .groupBy("vector", "slot")
            .agg(*to_columns("sum(value) AS value"))
            .toArrow()
            .sort_by("slot")
        )
        vector_ids = sums["vector"].to_numpy()
        values = sums["value"].to_numpy()
        return {
            vector_id: values[vector_ids == vector_id]
            for vector_id in np.unique(vector_ids).tolist()
        }

    def _total(self, segments: Collection[int], feature: str) -> float:
        return sum(entry.total for entry in self._entries(segments, feature))

    def _entries(self, segments: Collection[int], feature: str) -> list:
        position = self.features.index(feature)
        return [
            e for e in self._summary if e.position == position and e.segment in segments
        ]


class GameBlocks(FeatureBlocks):
    """Feature rows for played games from both perspectives, without duplicating team features.

    Each cell of games (see ``cells``) stores its team features once, plus two team indices and four
    rates per game. Every pass rebuilds the feature rows, a few thousand at a time.

    ``games`` has ``cell``, ``as_of``, ``segment``, ``first_id`` (the winner), ``second_id`` and
    ``rates`` (two head-to-head rates per perspective). ``teams`` has ``cell``, ``as_of``,
    ``team_id`` and ``values`` (seed and profile, repeated per role if they depend on the role).
    """

    def __init__(
        self, games: DataFrame, teams: DataFrame, features: Sequence[str]
    ) -> None:
        # Both sides share lineage, so rename one side's keys to avoid ambiguous column references.
        teams = teams.withColumnsRenamed({"cell": "its_cell", "as_of": "its_season"})
        cogrouped = games.groupBy("cell", "as_of").cogroup(
            teams.groupBy("its_cell", "its_season")
        )
        n_team_features = (len(features) - 2) // 2
        packed = cogrouped.applyInArrow(
            lambda left, right: _pack_games(left, right, n_team_features), _BLOCK_SCHEMA
        )
        self._store(packed, features, _unpack_games)


def map_matrices(
    rows: DataFrame,
    columns: Sequence[str],
    func: Callable[[np.ndarray], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each batch as a matrix with one row per input column and NaN for nulls.

    ``func`` yields dictionaries of output columns. Values are transferred to Python as one array
    per row, which is much cheaper than transferring separate columns.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["numbers"].flatten().to_numpy(zero_copy_only=False)
            yield from map(
                pa.record_batch, func(values.reshape(-1, len(columns)).T.copy())
            )

    cast_exprs = ", ".join(f"double({column})" for column in columns)
    return rows.selectExpr(f"array({cast_exprs}) AS numbers").mapInArrow(
        process_batches, schema
    )


def _pack_features(numbers: np.ndarray) -> Iterator[dict]:
    for segment in np.unique(numbers[0]):
        matrix = numbers[1:].compress(numbers[0] == segment, axis=1)
        features = matrix[1:]
        yield {
            "segment": [int(segment)],
            "size": [matrix.shape[1]],
            "lows": [features.min(axis=1)],
            "highs": [features.max(axis=1)],
            "sums": [features.sum(axis=1)],
            "matrix": [matrix.tobytes()],
        }


def _unpack(n_features: int, packed: pa.Buffer) -> Iterator[np.ndarray]:
    yield np.frombuffer(packed).reshape(n_features + 1, -1)


def _pack_games(games: pa.Table, teams: pa.Table, n_team_features: int) -> pa.Table:
    team_ids = teams["team_id"].combine_chunks()
    id_columns = (games[name] for name in ("first_id", "second_id"))
    team_idx = np.array([pc.index_in(ids, team_ids).to_numpy() for ids in id_columns])
    rates = (
        pc.list_flatten(games["rates"]).to_numpy().reshape(-1, 2, 2).transpose(1, 2, 0)
    )
    team_features = (
        pc.list_flatten(teams["values"])
        .to_numpy()
        .reshape(len(teams), -1, n_team_features)
    )
    segments, blocks = games["segment"].to_numpy(), []
    for segment in np.unique(segments):
        mask, stream = segments == segment, io.BytesIO()
        for array in (
            team_idx[..., mask],
            rates[..., mask],
            team_features.transpose(1, 2, 0),
        ):
            np.save(stream, np.ascontiguousarray(array))
        feature_matrices = (matrix[1:] for matrix in _unpack_games(stream.getvalue()))
        lows, highs, sums = zip(
            *((m.min(axis=1), m.max(axis=1), m.sum(axis=1)) for m in feature_matrices)
        )
        blocks.append(
            {
                "segment": int(segment),
                "size": 2 * int(mask.sum()),
                "lows": np.min(lows, axis=0),
                "highs": np.max(highs, axis=0),
                "sums": np.sum(sums, axis=0),
                "matrix": stream.getvalue(),
            }
        )
    return pa.Table.from_pylist(blocks)


def _unpack_games(packed: pa.Buffer | bytes) -> Iterator[np.ndarray]:
    """Yield matrices of winner-perspective then loser-perspective examples, in model feature order."""
    stream = io.BytesIO(packed)
    team_idx, rates, team_features = (np.load(stream) for _ in range(3))
    for start in range(0, team_idx.shape[1], GAMES_PER_MATRIX):
        game_slice = slice(start, start + GAMES_PER_MATRIX)
        team1 = team_features[0].take(team_idx[:, game_slice].ravel(), axis=1)
        team2 = team_features[-1].take(team_idx[::-1, game_slice].ravel(), axis=1)
        labels = np.repeat([1.0, 0.0], team1.shape[1] // 2)
        head_to_head = np.hstack(rates[..., game_slice])
        yield np.vstack(
            [labels, team1[0], team2[0], head_to_head, team1[1:], team2[1:]]
        )


def _sum_contributions(
    contributions: ContributionFn,
    features: Sequence[str],
    unpack: UnpackFn,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(float)
    for batch in batches:
        for segment, packed in zip(batch["segment"], batch["matrix"]):
            for labels, *columns in unpack(packed.as_buffer()):
                block = FeatureBlock(
                    segment.as_py(), labels, dict(zip(features, columns))
                )
                for vector_id, vector in contributions(block):
                    totals[vector_id] += vector
    for vector_id, total in totals.items():
        slots = np.arange(len(total))
        yield pa.record_batch(
            {"vector": [vector_id] * len(total), "slot": slots, "value": total}
        )
