"""Feature table diagnostics: summary statistics, drift, differences and correlations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from hoopcast.functions.expressions import double_literal, to_columns, unpivot_by_name
from hoopcast.operators.blocks import map_matrices
from hoopcast.runtime import create_local_df

# Absolute tolerance within which feature values are considered equal.
EQUALITY_TOLERANCE = 1e-9

_MOMENT_COLUMNS = (
    "n",
    "mean_a",
    "mean_b",
    "aa",
    "bb",
    "ab",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)


def summarize_features(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, mean, minimum and maximum per group and feature."""
    agg_exprs = (
        f"double({function}({name})) AS {name}_{function}"
        for name in features
        for function in ("avg", "min", "max")
    )
    unpivot_expr = unpivot_by_name(
        "feature",
        features,
        row_count="row_count",
        mean_value="{0}_avg",
        min_value="{0}_min",
        max_value="{0}_max",
    )
    wide_df = df.groupBy(*by).agg(*to_columns("count(*) AS row_count", *agg_exprs))
    return wide_df.selectExpr(*by, unpivot_expr)


def compute_feature_drift(
    training: DataFrame, requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare request features against the training data.

    Reports both means, the request minimum and maximum, and the number of requests outside the
    training range for each feature.
    """
    report_exprs = []
    for train_stats in summarize_features(training, features).collect():
        name = train_stats.feature
        low = double_literal(train_stats.min_value)
        high = double_literal(train_stats.max_value)
        out_of_range = f"{name} < {low} - {EQUALITY_TOLERANCE} OR {name} > {high} + {EQUALITY_TOLERANCE}"
        report_exprs.append(
            f"struct('{name}' AS feature, {double_literal(train_stats.mean_value)} AS train_mean, "
            f"avg({name}) AS request_mean, double(min({name})) AS request_min, "
            f"double(max({name})) AS request_max, count_if({out_of_range}) AS outside_rows)"
        )
    return requests.selectExpr(f"array({', '.join(report_exprs)}) reports").selectExpr(
        "inline(reports)"
    )


def compare_features(
    left: DataFrame, right: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Report how often and by how much each feature differs between two versions of a table.

    Rows with equal ``keys`` must have equal features. They are deduplicated and weighted by their
    count, so duplicate keys do not fan out in the join.
    """

    def deduplicate(df: DataFrame, prefix: str) -> DataFrame:
        value_exprs = (f"double(max({name})) AS {prefix}_{name}" for name in features)
        return df.groupBy(*keys).agg(
            *to_columns(f"count(*) AS {prefix}_rows", *value_exprs)
        )

    diffs = (
        deduplicate(left, "left")
        .join(deduplicate(right, "right"), list(keys))
        .selectExpr(
            "left_rows",
            unpivot_by_name("feature", features, gap="abs(left_{0} - right_{0})"),
        )
        .where("gap IS NOT NULL")
    )
    all_features = create_local_df(left.sparkSession, zip(features), "feature string")
    return (
        diffs.unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *to_columns(
                "coalesce(sum(left_rows), 0) AS compared_rows",
                f"sum(if(gap > {EQUALITY_TOLERANCE}, left_rows, 0)) AS changed_rows",
                "sum(left_rows * gap) / sum(left_rows) AS mean_abs_diff",
                "max(gap) AS max_abs_diff",
            )
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    Each task reduces its rows to central moments using matrix products, since one ``corr`` per pair
    would maintain a thousand running sums. The coefficient is null if either column is constant.
    """
    names = sorted(columns)
    schema = ", ".join(
        ["a bigint", "b bigint", *(f"{name} double" for name in _MOMENT_COLUMNS)]
    )
    moments = map_matrices(df, names, _compute_moments, schema)
    pairs = [(a, b) for b in range(len(names)) for a in range(b)]
    all_pairs = create_local_df(df.sparkSession, pairs, "a bigint, b bigint")

    def pooled_moment_sql(x: str, y: str) -> str:
        between_groups = f"sum(n * mean_{x} * mean_{y}) - sum(n * mean_{x}) * sum(n * mean_{y}) / sum(n)"
        return f"(sum({x}{y}) + ({between_groups}))"

    both_vary = " AND ".join(
        f"max(max_{x}) - min(min_{x}) > {EQUALITY_TOLERANCE}" for x in "ab"
    )
    pearson = f"try_divide({pooled_moment_sql('a', 'b')}, sqrt({pooled_moment_sql('a', 'a')} * {pooled_moment_sql('b', 'b')}))"
    labels = f"array({', '.join(map(repr, names))})"
    return (
        moments.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy(*to_columns(f"{labels}[a] AS feature_a", f"{labels}[b] AS feature_b"))
        .agg(
            *to_columns(
                "bigint(coalesce(sum(n), 0)) AS row_count",
                f"if({both_vary}, greatest(-1D, least(1D, {pearson})), NULL) AS correlation",
            )
        )
    )


def _compute_moments(remaining: np.ndarray) -> Iterator[dict]:
    """Yield the ``_MOMENT_COLUMNS`` of each column pair, grouping a batch's rows by null pattern."""
    while remaining.size:
        null_mask = np.isnan(remaining)
        same_pattern = (null_mask == null_mask[:, :1]).all(axis=0)
        non_null_indices = np.flatnonzero(~null_mask[:, 0])
        values = remaining[non_null_indices].compress(same_pattern, axis=1)
        remaining = remaining.compress(~same_pattern, axis=1)

        means = values.mean(axis=1)
        mins = values.min(axis=1)
        maxes = values.max(axis=1)
        centred = values - means[:, None]
        products = centred @ centred.T
        a, b = np.triu_indices(len(non_null_indices), k=1)
        yield {
            "a": non_null_indices[a],
            "b": non_null_indices[b],
            "n": np.full(len(a), float(values.shape[1])),
            "mean_a": means[a],
            "mean_b": means[b],
            "aa": products[a, a],
            "bb": products[b, b],
            "ab": products[a, b],
            "min_a": mins[a],
            "max_a": maxes[a],
            "min_b": mins[b],
            "max_b": maxes[b],
        }
