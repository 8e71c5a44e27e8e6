"""File system helpers built on the Hadoop FileSystem API, so they also work on object stores.

Every write targets a new folder and is considered complete once Spark has written its success
marker. Output from earlier runs is never deleted.
"""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def literal(path: str) -> str:
    """Escape glob characters in ``path``, for readers that treat paths as patterns."""
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders in ``path`` that match the glob pattern."""
    return sorted(
        entry.getName() for entry in _glob_paths(spark, f"{literal(path)}/{pattern}")
    )


def get_total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files and folders that match the glob pattern."""
    fs, _ = _resolve_path(spark, pattern)
    return sum(
        fs.getContentSummary(entry).getLength() for entry in _glob_paths(spark, pattern)
    )


def get_split_size(spark: SparkSession) -> int:
    """Return the session's maximum number of bytes per input partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def list_completed_subfolders(
    spark: SparkSession, path: str, pattern: str
) -> list[str]:
    """Like ``list_names``, but return only the folders that contain a success marker."""
    markers = _glob_paths(spark, f"{literal(path)}/{pattern}/{SUCCESS_MARKER}")
    return sorted(marker.getParent().getName() for marker in markers)


def write_folder(
    rows: DataFrame, folder: str, file_format: str = "parquet", **options
) -> None:
    """Write a new folder with a success marker, even if the session has markers disabled."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.save(folder, file_format, "errorifexists", **options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or up to ``limit`` bytes from the start of a file of any size."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def get_parent_folders(spark: SparkSession, path: str, levels: int) -> list[str]:
    """Return up to ``levels`` ancestor folders of ``path``, nearest first, stopping at the root."""
    fs, hadoop_path = _resolve_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    folders = []
    while (
        len(folders) < levels and (hadoop_path := hadoop_path.getParent()) is not None
    ):
        folders.append(hadoop_path.toString().rstrip("/"))
    return folders


def to_uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded path as it appears in Spark's file URIs."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def _glob_paths(spark: SparkSession, pattern: str) -> list:
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath() for status in fs.globStatus(hadoop_path) or []]


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
