"""Tests for commit rollback and for snapshot reads during concurrent commits."""

import json
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest
from hoopcast.sources.results import (
    COMMIT_RECORD,
    CommitConflictError,
    list_commits,
    committing,
    recover_pending_commit,
    read_result,
    rollback_commit,
)
from hoopcast.sources.snapshots import Snapshot
from tests.test_commits import read_file_contents, interrupt_at_each_step


def commit_values(spark, folder, withdrawn="", **values):
    with committing(spark, str(folder)) as outputs:
        outputs.withdraw(*withdrawn)
        for name, value in values.items():
            outputs.write(spark.range(value, value + 1, numPartitions=1), name)


def read_values_on_disk(folder):
    return {
        path.name: pq.read_table(path)["id"][0].as_py() for path in folder.glob("[a-z]")
    }


def test_interrupted_rollback_is_atomic_and_idempotent(spark, tmp_path):
    before, after = {"a": 1, "b": 1}, {"a": 2, "c": 2}
    commit_values(spark, tmp_path / "first", **before)
    commit_values(spark, tmp_path / "first", withdrawn="b", **after)
    outcomes = []
    for folder in interrupt_at_each_step(
        tmp_path, lambda folder: rollback_commit(spark, folder, 2)
    ):
        assert len(set(read_values_on_disk(folder).values())) <= 1
        recover_pending_commit(spark, str(folder))
        outcomes.append(read_values_on_disk(folder))
        assert rollback_commit(spark, str(folder), 2) == (outcomes[-1] == after)
        assert read_values_on_disk(folder) == before
        assert set(read_file_contents(tmp_path / "first").values()) <= set(
            read_file_contents(folder).values()
        )
    assert outcomes == [after] * 2 + [before] * 5


def test_rollback_fails_for_permanent_folder_or_missing_backup(spark, tmp_path):
    folder = str(tmp_path)
    with committing(spark, folder) as outputs:
        outputs.new_folder("kept").write(spark.range(1), "rows")
    for value in (2, 3):
        commit_values(spark, tmp_path, a=value, b=value)
    with pytest.raises(CommitConflictError, match="final"):
        rollback_commit(spark, folder, 1)
    (tmp_path / "_replaced" / list_commits(spark, folder)[-1].run / "b").rename(
        tmp_path / "archived"
    )
    with pytest.raises(FileNotFoundError, match="b has been removed"):
        rollback_commit(spark, folder, 3)
    assert read_values_on_disk(tmp_path) == {"a": 3, "b": 3}


def test_recovery_rejects_path_traversal_in_rollback_record(spark, tmp_path):
    # Handcrafted rollback record that points outside the output folder.
    record = {"run": "x", "old": [], "new": ["y"], "undoes": "../.."}
    (tmp_path / COMMIT_RECORD).write_text(json.dumps(record))
    with pytest.raises(ValueError, match="outside"):
        recover_pending_commit(spark, str(tmp_path))


@pytest.mark.parametrize(
    "between, conflicts", [("ab", True), ("b", False), ("z", False)]
)
def test_snapshot_conflicts_only_if_concurrent_commit_writes_both_results(
    spark, tmp_path, between, conflicts
):
    commit_values(spark, tmp_path, a=1, b=1)
    snapshot = Snapshot(spark)
    snapshot.read(str(tmp_path), "a")
    commit_values(spark, tmp_path, **dict.fromkeys(between, 2))
    with pytest.raises(CommitConflictError) if conflicts else nullcontext():
        assert (
            snapshot.read(str(tmp_path), "b").first().id
            == read_values_on_disk(tmp_path)["b"]
        )


def test_snapshot_retries_first_read_after_concurrent_commit(spark, tmp_path):
    def read_then_commit():
        df = read_result(spark, str(tmp_path / "a"))
        if read_values_on_disk(tmp_path)["a"] < 3:
            commit_values(
                spark,
                tmp_path,
                **dict.fromkeys("ab", read_values_on_disk(tmp_path)["a"] + 1)
            )
        return df

    commit_values(spark, tmp_path, a=1, b=1)
    snapshot = Snapshot(spark)
    assert snapshot.open(str(tmp_path), "a", read_then_commit).first().id == 3
    assert snapshot.read(str(tmp_path), "b").first().id == 3
