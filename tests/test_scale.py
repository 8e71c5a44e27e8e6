"""Scalability tests for skew handling, broadcast size limits, column pruning and filter pushdown."""

import re
import statistics

import pytest
from pyspark.sql import functions as F

from hoopcast.operators import overlap, skew
from hoopcast.operators.ordering import (
    with_distributed_ntile,
    compute_expanding_medians,
)
from hoopcast.operators.skew import (
    Lookup,
    join_lookups,
    counted_hot_keys,
    replicate_per_salt,
    estimate_hot_keys,
    join_common_items,
    repeat_rows,
    repeated_joins,
    salted_join,
)
from hoopcast.queries import box_scores, features, head_to_head
from hoopcast.runtime import create_local_df

NUM_ROWS = 64_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows are duplicates of a single hot key."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "int(if(id % 2 = 0, 0, id)) AS team"
    )


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "task_bytes, join", [(2**20, "ShuffledHashJoin"), (99, "SortMergeJoin")]
)
def test_chained_joins_keep_duplicate_rows_spread_across_partitions(
    spark, skewed, as_if_large, monkeypatch, capsys, task_bytes, join
):
    monkeypatch.setattr(skew, "HASH_MAP_BYTES", task_bytes)
    teams = Lookup.of(
        spark.range(0, NUM_ROWS, 3).selectExpr("id AS team", "id + 1 AS next"), "team"
    )
    joined = join_lookups(
        skewed, *(teams.on("team", prefix=prefix) for prefix in "abcd")
    )
    assert (
        joined.where("dnext <=> if(team % 3 = 0, team + 1, NULL)").count() == NUM_ROWS
    )
    assert max_partition_rows(joined) < NUM_ROWS / 3
    assert (
        re.findall(r"\(\d+\) (S\w+Join)", get_query_plan(joined, capsys)) == [join] * 4
    )


def test_estimates_hot_keys_for_multiple_joins_in_one_pass(skewed):
    df = skewed.selectExpr("team", "team + 7 AS opponent")
    expected = estimate_hot_keys(df, ["team"]) | estimate_hot_keys(
        df, ["team", "opponent"]
    )
    assert len(expected) == 2
    assert estimate_hot_keys(df, ["team"], ["team", "opponent"]) == expected


def test_salted_join_splits_hot_key_from_single_partition(spark, as_if_large):
    df = spark.range(20_000, numPartitions=1).selectExpr("7 AS team", "id AS game")
    joined = salted_join(df, spark.range(9).selectExpr("id AS team"), ["team"], "inner")
    assert joined.count() == 20_000
    assert max_partition_rows(joined) < 20_000 / 2


def test_salt_count_scales_with_key_frequency_not_partition_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _: 20_000)
    key_counts = [(1, 5_000), (2, 50_001), (3, 250_000), (4, 400_000_000)]
    counts_df = create_local_df(spark, key_counts, "team int, count long")
    hot_keys = counted_hot_keys(counts_df, ["team"], total=10**9)
    replicated = replicate_per_salt(
        spark.range(5).selectExpr("id AS team"), ["team"], hot_keys
    )
    assert dict(replicated.groupBy("team").count().collect()) == {
        0: 1,
        1: 1,
        2: 2,
        3: 5,
        4: 8_000,
    }


@pytest.mark.parametrize("n_pairs, n_items", [(2_000, 4), (2, 4_000)])
def test_join_common_items_spreads_high_fanout_team_across_partitions(
    spark, monkeypatch, n_pairs, n_items
):
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _: 32)
    pairs = spark.range(1, n_pairs + 1, numPartitions=1).selectExpr(
        "2018 AS season", "0L AS team1_id", "id AS team2_id"
    )
    team_items = spark.range((n_pairs + 1) * n_items, numPartitions=1).selectExpr(
        "2018 AS season",
        f"id DIV {n_items} AS team_id",
        f"id % {n_items} AS item",
        "id AS n",
    )
    joined = join_common_items(pairs, team_items, "item", "n")
    is_correct = f"team1_n = item AND team2_n = team2_id * {n_items} + item"
    assert joined.where(is_correct).distinct().count() == joined.count() == 8_000
    assert max_partition_rows(joined) < 8_000 / 4


def test_salted_join_partitioning_is_deterministic(spark, skewed, as_if_large):
    """Nondeterministic salts could drop or duplicate rows if an executor is lost mid-shuffle."""

    def count_rows_per_partition():
        joined = salted_join(
            skewed, spark.range(3).selectExpr("int(id) AS team"), ["team"]
        )
        return sorted(joined.groupBy(F.spark_partition_id()).count().collect())

    assert count_rows_per_partition() == count_rows_per_partition()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left_df = create_local_df(
        spark, zip([1] * 30 + [2] * 30 + [None] * 30 + [3, 4]), "team int"
    )
    right_df = create_local_df(
        spark, [(1, 1), (1, 2), (3, 3), (None, 4), (2**40, 5)], "team long, n int"
    )
    salted = salted_join(left_df, right_df, ["team"], how)
    unsalted = left_df.join(right_df, "team", how)
    assert sorted(salted.collect(), key=str) == sorted(unsalted.collect(), key=str)


def test_repeated_joins_shuffle_only_the_lookup_table(
    spark, skewed, as_if_large, capsys
):
    with repeated_joins(skewed, ["team"], estimate_hot_keys(skewed, ["team"])) as join:
        joined = join(spark.range(3).selectExpr("int(id) AS team"))
        assert get_query_plan(joined, capsys).count("ENSURE_REQUIREMENTS") == 1
        assert dict(joined.groupBy("team").count().collect()) == {0: NUM_ROWS / 2, 1: 1}
        assert max_partition_rows(joined) < NUM_ROWS / 3


def test_broadcasts_only_tables_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1_000)
    cases = {
        "id + 1": True,
        "repeat('x', 100)": False,
        "array_repeat(id, 20)": False,
        "array_repeat(struct(id), 5)": False,
        "binary(repeat('x', 100))": False,
        "array(struct(repeat('x', 100)))": False,
    }
    for value_expr, expected in cases.items():
        df = spark.range(10).selectExpr("id", f"{value_expr} AS value")
        assert Lookup.of(df, "id").fits_broadcast is expected
    assert not Lookup.of(spark.range(200), "id").fits_broadcast
    assert Lookup.of(spark.range(0), "id").fits_broadcast


def test_repeat_rows_spreads_large_counts_across_partitions(spark, as_if_large):
    repeated = repeat_rows(
        create_local_df(spark, [(1, 5_000), (2, 1)], "team int, n long"), "n"
    )
    assert dict(repeated.groupBy("team").count().collect()) == {1: 5_000, 2: 1}
    assert max_partition_rows(repeated) < 1_000


def test_distributed_ntile_spreads_duplicates_across_partitions(skewed):
    bucketed = with_distributed_ntile(skewed, ["team"], 3, "run")
    bucket_stats = bucketed.groupBy("run").agg(F.count("*"), F.max("team")).collect()
    assert sorted(bucket_stats) == [
        (0, 21_334, 0),
        (1, 21_333, 21_333),
        (2, 21_333, NUM_ROWS - 1),
    ]
    assert max_partition_rows(bucketed) < NUM_ROWS / 4


@pytest.mark.parametrize("size", [0, 1, 3, 7])
def test_distributed_ntile_matches_builtin_on_small_inputs(spark, size):
    df = spark.range(size)
    expected = df.selectExpr("id", "ntile(5) OVER (ORDER BY id) - 1").collect()
    assert sorted(with_distributed_ntile(df, ["id"], 5, "run").collect()) == sorted(
        expected
    )


def test_expanding_medians_for_key_spanning_many_partitions(spark, as_if_large):
    rows = [(n % 7 // 6, 2000 + n % 3, float(n * n % 101)) for n in range(900)] + [
        (2, 2000, None)
    ]
    df = create_local_df(spark, rows, "team int, season int, value double")
    expected = [
        (
            team,
            as_of,
            statistics.median(v for t, s, v in rows if t == team and s < as_of),
        )
        for team in (0, 1)
        for as_of in (2001, 2002, 2003)
    ]
    assert (
        sorted(compute_expanding_medians(df, ["team"], range(2000, 2004)).collect())
        == expected
    )


def test_scans_prune_columns_and_push_down_season_filters(spark, sample_dir, capsys):
    plan = get_query_plan(head_to_head.head_to_head(spark, sample_dir), capsys)
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<season:int,w_team_id:bigint,l_team_id:bigint>"
    }
    assert (
        plan.count("GreaterThanOrEqual(season,2003), LessThanOrEqual(season,2017)") == 2
    )


def test_winner_and_loser_rows_share_one_scan_without_shuffle(
    spark, sample_dir, capsys
):
    for query in (box_scores.game_efficiency, features.training_set):
        plan = get_query_plan(query(spark, sample_dir), capsys)
        assert plan.count("ReadSchema") == 2
        assert not re.search(r"\) Exchange|Python|Cartesian|NestedLoop", plan)


def test_season_leaders_applies_partial_top_n_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(box_scores.season_leaders(spark, sample_dir), capsys)
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize("n_teams, n_systems", [(400, 3), (2, 60)])
def test_system_overlap_spreads_many_teams_or_systems_across_partitions(
    spark, as_if_large, n_teams, n_systems
):
    rankings = spark.range(n_teams * n_systems, numPartitions=1).selectExpr(
        *(
            "2018 AS season",
            "1 AS ranking_day_num",
            f"string(id % {n_systems}) AS system_name",
        ),
        *(f"id DIV {n_systems} AS team_id", "int(id) AS ordinal_rank"),
    )
    teams = spark.range(n_teams).selectExpr("id AS team_id", "7L AS league_id")
    pairs = overlap.compute_system_overlap(rankings, teams).collect()
    assert (
        len({row[2:4] for row in pairs})
        == len(pairs)
        == n_systems * (n_systems - 1) // 2
    )
    for row in pairs:
        rank_diff = abs(int(row.system_a) - int(row.system_b))
        assert row[4:] == (n_teams, 0, rank_diff, pytest.approx(1))

    cells = overlap._replicate_to_cells(rankings.selectExpr("*", "7L AS league_id"))
    assert max_partition_rows(cells) < cells.count() / 4
