"""Performance tests for reading and writing large stored tables."""

import pyarrow as pa
from hoopcast.sources.outputs import write_history
from hoopcast.sources.stores import KeyedTable
from tests.costs import costing


def test_read_after_upsert_does_not_shuffle_unchanged_rows(
    spark, tmp_path, as_if_large
):
    base_df = spark.range(600_000).selectExpr("id", "xxhash64(id) AS value")
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.create(base_df)
    table.upsert(spark.range(599_990, 600_005).selectExpr("id", "0L AS value"))
    with costing(spark) as cost:
        current_df, (old_df, new_df) = table.read(), table.changed_rows(since=0)
        assert current_df.selectExpr("count(*)", "count_if(value = 0)").first() == (
            600_005,
            15,
        )
        assert sorted(old_df.collect()) == base_df.where("id >= 599990").collect()
        assert new_df.count() == 15
    assert cost.shuffled_bytes < 100_000


def test_history_is_written_without_a_blocking_sort(spark, tmp_path):
    def add_saw_files_column(batches):
        for batch in batches:
            saw_files = any(tmp_path.rglob("season=*"))
            yield batch.append_column("saw_files", pa.repeat(saw_files, len(batch)))

    # Use more rows than the buffers between the Python worker and the writer can hold.
    df = spark.range(2_000_000, numPartitions=1).selectExpr(
        "int(id % 3) AS season", "id"
    )
    history_df = df.mapInArrow(
        add_saw_files_column, "season int, id bigint, saw_files boolean"
    )
    stored_df = write_history(history_df, str(tmp_path))
    agg_exprs = ("count(*)", "count_if(season = id % 3)", "any(saw_files)")
    assert stored_df.selectExpr(*agg_exprs).first() == (2_000_000, 2_000_000, True)
