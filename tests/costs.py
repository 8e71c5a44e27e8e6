"""Measure the Spark jobs, tasks, stored bytes and shuffle bytes used by a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from hoopcast.runtime import get_shared_folder


@dataclass
class Cost:
    jobs: int = 0
    widest_stage: int = 0
    stored_bytes: int = 0
    shuffled_bytes: int = 0


@contextmanager
def costing(spark: SparkSession) -> Iterator[Cost]:
    """Yield a ``Cost`` that is populated when the ``with`` block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    cost = Cost()
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    disk_manager = sc._jsc.sc().env().blockManager().diskBlockManager()
    get_stored_sizes = partial(_get_file_sizes, folder, "part-*")
    get_shuffle_sizes = partial(
        _get_file_sizes, Path(disk_manager.localDirsString()[0]), "shuffle_*.data"
    )
    existing = get_stored_sizes() | get_shuffle_sizes()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield cost
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stages = (
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    )
    cost.jobs = len(jobs)
    cost.widest_stage = max((stage.numTasks for stage in stages if stage), default=0)
    cost.stored_bytes = sum(
        size for file, size in get_stored_sizes().items() if file not in existing
    )
    cost.shuffled_bytes = sum(
        size for file, size in get_shuffle_sizes().items() if file not in existing
    )


def _get_file_sizes(folder: Path, pattern: str) -> dict[Path, int]:
    sizes = {}
    for file in folder.rglob(pattern):
        # Spark may clean up unused files at any time.
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes
