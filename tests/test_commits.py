"""Commit atomicity: a job interrupted at any write or rename leaves all old or all new results."""

import csv
import itertools
import json
import shutil
from contextlib import suppress
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from hoopcast.plans.forecast import run_forecast
from hoopcast.plans.training import FeaturePlan
from hoopcast.runtime import create_local_df
from hoopcast.settings import Settings
from hoopcast.sources import filesystem
from hoopcast.sources.inputs import Inputs
from hoopcast.sources.models import load_model
from hoopcast.sources.outputs import read_predictions
from hoopcast.sources.results import (
    COMMIT_RECORD,
    committing,
    recover_pending_commit,
    read_result,
)
from tests.support import Stop, stopping_after

FAST_SETTINGS = Settings(c_grid=(1.0,), train_offset=0)


@pytest.fixture(scope="module")
def fitted(spark, odd_dir):
    plan = FeaturePlan(Inputs(spark, odd_dir), FAST_SETTINGS)
    model, features = plan.fit_for(plan.requests)
    return (
        model,
        features.where("matchup_id = '2018_1102_1101'").coalesce(1).checkpoint(),
    )


@pytest.fixture
def numbered_inputs(spark, odd_dir, fitted, monkeypatch):
    """Return an input factory that stubs out training and tags every result with a run number."""
    model, features = fitted
    base_inputs = Inputs(spark, odd_dir)
    empty_entries = base_inputs.table("tourney_entries").limit(0)

    def make_inputs(run_number):
        tagged_df = features.replace("2018_1102_1101", str(run_number), "matchup_id")
        monkeypatch.setattr(FeaturePlan, "__init__", lambda *_: None)
        monkeypatch.setattr(FeaturePlan, "requests", None)
        monkeypatch.setattr(
            FeaturePlan, "fit_for", lambda *_: (replace(model, c=run_number), tagged_df)
        )
        malformed_df = create_local_df(spark, [(str(run_number),)], "matchup_id string")
        return base_inputs.replacing(
            {"matchup_requests": malformed_df, "tourney_entries": empty_entries}
        )

    return make_inputs


def interrupt_at_each_step(tmp_path, job):
    """Run the job on copies of the ``first`` folder, interrupting it one step later each time."""
    for n_steps in itertools.count():
        folder = shutil.copytree(tmp_path / "first", tmp_path / str(n_steps))
        with stopping_after(n_steps), suppress(Stop):
            job(str(folder))
            return
        yield folder


def read_run_numbers(folder):
    """Read each result's run number directly from disk, bypassing the commit protocol."""

    def read_first_id(path):
        with path.open() as file:
            header, (first_id, _) = csv.reader(file)
        assert header == ["ID", "Pred"]
        return first_id

    readers = {
        "predict.csv": read_first_id,
        "win_model": lambda path: pq.read_table(path)["c"][0].as_py(),
        "reports/set_aside": lambda path: pq.read_table(path)["line_text"][0].as_py(),
    }
    return [
        int(read(folder / name))
        for name, read in readers.items()
        if (folder / name).exists()
    ]


def read_file_contents(folder):
    return {
        p.relative_to(folder): p.read_bytes() for p in folder.rglob("*") if p.is_file()
    }


def test_model_report_and_predictions_commit_atomically(
    spark, numbered_inputs, tmp_path
):
    def run_job(folder, run_number=2):
        run_forecast(
            numbered_inputs(run_number), folder, FAST_SETTINGS, single_file=True
        )

    run_job(str(tmp_path / "first"), 1)
    outcomes, missing_count = [], 0
    for folder in interrupt_at_each_step(tmp_path, run_job):
        assert len(set(read_run_numbers(folder))) <= 1
        missing_count += not (folder / "predict.csv").exists()
        outcomes.append(load_model(spark, FAST_SETTINGS, str(folder)).c)
        assert read_run_numbers(folder) == outcomes[-1:] * 3
        assert set(read_file_contents(tmp_path / "first").values()) <= set(
            read_file_contents(folder).values()
        )
    assert outcomes == [1] * 6 + [2] * 7 and missing_count


def test_switching_output_layout_removes_stale_predictions(
    spark, numbered_inputs, tmp_path
):
    for run_number, single_file in enumerate([True, False]):
        run_forecast(
            numbered_inputs(run_number), str(tmp_path), FAST_SETTINGS, single_file
        )
    assert not (tmp_path / "predict.csv").exists()
    assert read_predictions(spark, str(tmp_path)).first().matchup_id == "1"


@pytest.mark.parametrize("overtaken_at", range(1, 6))
def test_commit_tolerates_concurrent_recovery_by_a_reader(
    spark, tmp_path, monkeypatch, overtaken_at
):
    def write(value):
        with committing(spark, str(tmp_path)) as outputs:
            for name in "ab":
                outputs.write(spark.range(value, value + 1, numPartitions=1), name)

    def move_with_recovery(*args):
        if next(move_counter) == overtaken_at:
            assert recover_pending_commit(spark, str(tmp_path))
        original_move(*args)

    write(1)
    move_counter = itertools.count()
    original_move = filesystem.move
    monkeypatch.setattr(filesystem, "move", move_with_recovery)
    write(2)
    assert [pq.read_table(tmp_path / name)["id"].to_pylist() for name in "ab"] == [
        [2],
        [2],
    ]


def test_new_folder_does_not_overwrite_existing_folder(spark, tmp_path):
    def commit_new_folder(value):
        with committing(spark, str(tmp_path)) as outputs:
            outputs.new_folder("kept").write(spark.range(value, value + 1), "rows")

    commit_new_folder(1)
    with pytest.raises(FileExistsError):
        commit_new_folder(2)
    assert read_result(spark, str(tmp_path / "kept" / "rows")).collect() == [(1,)]


def test_recovery_rejects_path_traversal_in_commit_record(spark, tmp_path):
    # Handcrafted commit record that points outside the output folder.
    (tmp_path / COMMIT_RECORD).write_text(
        json.dumps({"run": "x", "old": ["../y"], "new": []})
    )
    with pytest.raises(ValueError, match="outside"):
        recover_pending_commit(spark, str(tmp_path))
