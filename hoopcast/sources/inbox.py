"""File-based deliveries, discovered recursively under ``<inbox>/<input_kind>/``.

A delivery is identified by its inbox-relative path and its content. Touching a file or moving the
whole inbox therefore creates no new delivery, while changing a file's content does.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hoopcast.functions.expressions import to_columns
from hoopcast.operators.skew import Lookup, join_lookups
from hoopcast.runtime import (
    build_small_files_session,
    rebind_to_session,
    materialize,
    create_local_df,
)
from hoopcast.sources import filesystem
from hoopcast.sources.csv_inputs import INPUT_KINDS, parse_with_headers
from hoopcast.sources.csv_records import BLOCK_KEY, read_lines

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class Inbox:
    """Lists the files in an inbox, one row per file, without reading their contents.

    Each row has ``file_path``, ``relative_path``, ``input_kind``, ``delivered_at`` (the
    modification time), and a ``file_stamp`` that changes whenever the file may have changed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def files(self) -> DataFrame:
        """List all files currently in the inbox."""
        scan_df = self._scan(build_small_files_session(self.spark).read)
        return rebind_to_session(
            self._filled(scan_df).union(self._empty(scan_df)), self.spark
        )

    def filled_files(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """List the non-empty files as a batch or streaming DataFrame."""
        return self._filled(self._scan(reader))

    def empty_files(self) -> DataFrame:
        """List zero-byte files, which Spark lists but never scans. ``delivered_at`` is null."""
        return rebind_to_session(
            self._empty(self._scan(build_small_files_session(self.spark).read)),
            self.spark,
        )

    def _filled(self, scan_df: DataFrame) -> DataFrame:
        metadata_fields = ("file_path", "file_size", "file_modification_time")
        return self._described(
            scan_df.select(*(f"_metadata.{name}" for name in metadata_fields))
        )

    def _empty(self, scan_df: DataFrame) -> DataFrame:
        path_rows = zip(scan_df.inputFiles())
        listed_df = create_local_df(
            scan_df.sparkSession, path_rows, "file_path string"
        ).selectExpr(
            "*", "0L AS file_size", "timestamp(NULL) AS file_modification_time"
        )
        non_empty_df = scan_df.selectExpr(self._relative_path("_metadata.file_path"))
        metadata_df = self._described(listed_df)
        return metadata_df.join(non_empty_df, "relative_path", "left_anti").select(
            metadata_df.columns
        )

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        binary_reader = reader.format("binaryFile").schema(_FILE_SCHEMA)
        return binary_reader.load(
            filesystem.literal(self.folder), recursiveFileLookup=True
        )

    def _relative_path(self, uri_col: str) -> str:
        prefix_length = len(filesystem.to_uri_path(self.spark, self.folder)) + 1
        path_expr = f"regexp_replace({uri_col}, '^[^/]*:(//[^/]*)?', '')"
        return f"substring({path_expr}, {prefix_length + 1}) AS relative_path"

    def _described(self, files: DataFrame) -> DataFrame:
        mtime_expr = "unix_micros(file_modification_time)"
        return files.selectExpr(
            "file_path",
            self._relative_path("file_path"),
            "regexp_extract(relative_path, '^([^/]*)/') AS input_kind",
            f"timestampadd(MICROSECOND, {mtime_expr}, TIMESTAMP_NTZ '1970-01-01') AS delivered_at",
            f"concat_ws(' ', relative_path, file_size, {mtime_expr}) AS file_stamp",
        )


class OpenedFiles:
    """A batch of ``Inbox`` files, read once and line by line to support any file size.

    ``deliveries`` has one row per file, including empty files, with its ``delivery_id``.
    """

    def __init__(self, files: DataFrame) -> None:
        paths = [
            filesystem.literal(unquote(uri))
            for (uri,) in files.select("file_path").collect()
        ]
        strip_cr_expr = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
        lines_df = read_lines(files.sparkSession, paths).withColumn(
            "line_text", *to_columns(strip_cr_expr)
        )
        self._lines = materialize(lines_df.where("line_text != ''"))
        # Sum the line hashes so that the digest is independent of Spark's file split boundaries.
        blocks_df = self._lines.groupBy(*BLOCK_KEY).agg(
            *to_columns(
                "min(line_id) AS first_id",
                "min_by(line_text, line_id) AS first_text",
                "sum(CAST(xxhash64(line_text) AS decimal(20))) AS digest",
            )
        )
        self._blocks = materialize(blocks_df)
        file_summary_df = self._blocks.groupBy("file_path").agg(
            *to_columns(
                "min(block_start) AS header_index",
                "min_by(first_text, block_start) AS header_text",
                "sum(digest) AS digest",
            )
        )
        self.deliveries = materialize(
            files.select("relative_path", "input_kind", "delivered_at", "file_path")
            .join(file_summary_df, "file_path", "left")
            .selectExpr(
                "xxhash64(relative_path, header_text, digest) AS delivery_id", "*"
            )
        )

    def parse(self, deliveries: DataFrame, input_kind: str) -> DataFrame:
        """Parse a subset of ``deliveries``, with the output of ``csv_inputs.parse_deliveries``."""
        files = deliveries.where(f"input_kind = '{input_kind}'")
        blocks_df = self._blocks.join(files, "file_path").select(
            *BLOCK_KEY, "first_id", "header_index"
        )
        # A block never has more lines than bytes, so line_index increases across the whole file.
        lines_df = (
            join_lookups(self._lines, Lookup.of(blocks_df, *BLOCK_KEY), how="inner")
            .selectExpr("*", "block_start + line_id - first_id AS line_index")
            .where("line_index > header_index")
        )
        lineage_cols = ["delivery_id", "input_kind", "delivered_at"]
        headers_df = files.select("file_path", "header_text", *lineage_cols)
        return parse_with_headers(
            lines_df, headers_df, INPUT_KINDS[input_kind], [*lineage_cols, "line_index"]
        )
