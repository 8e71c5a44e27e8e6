"""Tests for table storage, result publishing and the jobs' shared working directory."""

import re
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from hoopcast.runtime import (
    PARTITIONS_SETTING,
    build_session,
    new_scratch_folder,
    get_shared_folder,
    shuffle_partitions,
    create_local_df,
)
from hoopcast.sources.outputs import write_predictions
from hoopcast.sources.results import publish, read_result
from hoopcast.sources.stores import AppendTable, KeyedTable
from tests.support import Stop, stopping_at

SCHEMA = "team_id bigint, wins int"


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "odd [name]" / "records"), SCHEMA)
    with stopping_at("records"), pytest.raises(Stop):
        table.append(create_local_df(spark, [(1, 0)], SCHEMA), "007")
    assert table.read().collect() == []
    for wins in (1, 2):
        table.append(create_local_df(spark, [(1, wins)], SCHEMA), "007")
    assert table.read(with_part=True).collect() == [(1, 1, "007")]


def test_upserts_match_reference_dict_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hoopcast.sources.stores.CHANGES_PER_SNAPSHOT", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["team_id"], removed="wins < 0")
    states = [{1: 0, 2: 0}]
    table.create(create_local_df(spark, states[0].items(), SCHEMA))
    for n, changes in enumerate(({1: 1}, {2: -1, 3: 1}, {}, {3: 2, 4: -1}, {2: 5})):
        table.upsert(create_local_df(spark, changes.items(), SCHEMA), f"batch{n}")
        states.append(
            {team: wins for team, wins in (states[-1] | changes).items() if wins >= 0}
        )
    table.upsert(create_local_df(spark, [(2, 99)], SCHEMA), "batch1")
    assert dict(table.read().collect()) == states[-1]
    assert [
        dict(table.read(before=f"batch{n}").collect()) for n in range(len(states))
    ] == states
    assert len(list(tmp_path.glob("*-snapshot.*"))) == 2
    old_df, new_df = table.changed_rows(since=1)
    assert (dict(old_df.collect()), dict(new_df.collect())) == ({2: 0}, {2: 5, 3: 2})


def test_snapshot_rewrites_only_changed_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hoopcast.sources.stores.CHANGES_PER_SNAPSHOT", 1)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["team_id"], "wins < 0", "team_id")
    table.create(create_local_df(spark, [(1, 0), (2, 0), (3, 0)], SCHEMA))
    for changes in ([(2, 1), (4, 1)], [(3, -1)], []):
        table.upsert(create_local_df(spark, changes, SCHEMA))
    assert sorted(table.read().collect()) == [(1, 0), (2, 1), (4, 1)]
    written_partitions = [
        path.name[-1] for path in sorted(tmp_path.glob("*-snapshot.*/team_id=*"))
    ]
    assert "".join(written_partitions) == "123" + "24" + "3"


def test_changed_rows_prunes_partitions_and_pushes_down_sort_key(
    spark, tmp_path, capsys
):
    schema = "season int, day int, wins int"
    key_cols = ["season", "day"]
    table = KeyedTable(
        spark, str(tmp_path), schema, key_cols, partition_by="season", sort_by="day"
    )
    rows = [(season, day, day) for day in (3, 1, 4, 2) for season in (2017, 2018)]
    table.create(create_local_df(spark, rows, schema).coalesce(1))
    files = tmp_path.glob("*/season=*/*.parquet")
    assert [pq.read_table(path)["day"].to_pylist() for path in files] == [
        [1, 2, 3, 4]
    ] * 2

    table.upsert(create_local_df(spark, [(2018, 4, 0), (2018, 9, 0)], schema))
    old_df, _ = table.changed_rows(since=0)
    old_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*2018.*\nPushedFilters: .*In\(day", plan)
    assert old_df.collect() == [(2018, 4, 4)]


@pytest.mark.parametrize(
    "single_file, name", [(False, "predictions"), (True, "predict.csv")]
)
def test_rerun_replaces_result_without_deleting_files(
    spark, tmp_path, single_file, name
):
    def write(pred):
        df = spark.range(9).selectExpr("string(id) AS matchup_id", f"{pred}D AS pred")
        return write_predictions(df, str(tmp_path), single_file)

    def read_file_contents():
        return {path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()}

    write(0.25)
    original_contents = read_file_contents()
    assert (
        write(0.5) == str(tmp_path / name)
        and (tmp_path / name).is_file() == single_file
    )
    for path in (tmp_path / name, tmp_path):
        df = spark.read.csv(str(path), header=True, recursiveFileLookup=True)
        assert df.columns == ["ID", "Pred"]
        assert sorted(df.collect()) == [(str(n), "0.5") for n in range(9)]
    assert original_contents <= read_file_contents()


def test_failed_publish_preserves_previous_result(spark, tmp_path):
    path_parts = str(tmp_path), "odd [name]"
    path = "/".join(path_parts)
    with pytest.raises(FileNotFoundError):
        read_result(spark, path)
    publish(create_local_df(spark, [(1, 1)], SCHEMA), *path_parts)
    failing_df = spark.range(1, numPartitions=1).selectExpr(
        "id AS team_id", "1 / id AS wins"
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        publish(failing_df, *path_parts)
    assert read_result(spark, path).collect() == [(1, 1)]

    publish(create_local_df(spark, [(2, 2)], SCHEMA), *path_parts)
    assert read_result(spark, path).collect() == [(2, 2)]


def test_local_shuffle_partitions_default_to_core_count_unless_configured(spark):
    session = spark.newSession()
    session.conf.unset(PARTITIONS_SETTING)
    with mock.patch(
        "pyspark.sql.SparkSession.Builder.getOrCreate", return_value=session
    ):
        assert (
            shuffle_partitions(build_session()) == spark.sparkContext.defaultParallelism
        )
        session.conf.set(PARTITIONS_SETTING, 200)
        assert shuffle_partitions(build_session()) == 200


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    assert new_scratch_folder(spark, "x").startswith(get_shared_folder(spark) + "/x-")
    assert new_scratch_folder(spark, "x") != new_scratch_folder(spark, "x")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)

    session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")
