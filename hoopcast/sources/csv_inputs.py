"""Parse CSV text into typed rows, from a table of delivered files or from files in a folder.

Columns are resolved by header name, per file. Every data line produces exactly one row, whose
``reason`` is null if the line is valid and otherwise the first of these that applies:

- ``missing_column``: the file's header lacks a required column;
- ``field_count``: the quoting is malformed, or the field count differs from the header's;
- ``bad_number``: a numeric field is present but is not a valid integer of its type;
- ``missing_key``: a season, day or team id is missing;
- ``bad_code``: a bracket code or matchup id is missing or malformed.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions import csv_text, identifiers
from hoopcast.functions.expressions import to_columns, string_literal
from hoopcast.operators.skew import Lookup, join_lookups
from hoopcast.runtime import new_scratch_folder, create_local_df
from hoopcast.schemas import (
    ENTRY_FIELDS,
    GAME_FIELDS,
    RANKING_FIELDS,
    REQUEST_FIELDS,
    Field,
)
from hoopcast.sources.csv_columns import (
    CsvLayout,
    any_ends_inside_quote,
    parse_raw_lines,
    parse_chunks,
)
from hoopcast.sources.csv_records import (
    LINES_PER_RUN,
    UnreadableInputError,
    detect_line_separator,
    read_leading_bytes,
    read_raw_lines,
    read_record_runs,
    read_records,
)


@dataclass(frozen=True)
class InputKind:
    """An input file type: its target table, fields and the SQL predicate validating its codes."""

    table: str
    fields: tuple[Field, ...]
    has_valid_code: str = "true"

    @property
    def has_codes(self) -> bool:
        """Whether lines need code validation in addition to the numeric checks."""
        return self.has_valid_code != "true"


INPUT_KINDS = {
    "regular": InputKind("regular_games", GAME_FIELDS),
    "tourney": InputKind("tourney_games", GAME_FIELDS),
    "entries": InputKind("tourney_entries", ENTRY_FIELDS, identifiers.IS_VALID_CODE),
    "rankings": InputKind("team_rankings", RANKING_FIELDS),
    "requests": InputKind(
        "matchup_requests", REQUEST_FIELDS, identifiers.IS_VALID_MATCHUP
    ),
}


def parse_deliveries(deliveries_df: DataFrame, input_kind: str) -> DataFrame:
    """Parse the ``file_text`` of all deliveries of the given input kind.

    Lines are repartitioned in chunks before parsing, so a very large file is spread across tasks.
    """
    kind = INPUT_KINDS[input_kind]
    passthrough_cols = [name for name in deliveries_df.columns if name != "file_text"]
    lines_df = (
        deliveries_df.where(f"input_kind = '{input_kind}'")
        .selectExpr(*passthrough_cols, f"{csv_text.split_lines('file_text')} AS lines")
        .selectExpr("*", f"{csv_text.fields('get(lines, 0)')} AS header")
        .selectExpr(
            *passthrough_cols, "lines", *_layout(kind, accept_column_names=False)
        )
        .selectExpr("*", "posexplode_outer(lines) AS (line_index, line_text)")
        .where("line_index > 0")
        .repartition("delivery_id", *to_columns(f"line_index DIV {LINES_PER_RUN}"))
    )
    return _parse_lines(
        lines_df, kind, [*passthrough_cols, "bigint(line_index) AS line_index"]
    )


def read_files(spark: SparkSession, path: str, kind: InputKind) -> DataFrame:
    """Read an exported CSV file, or a folder of files of the same kind, into typed rows.

    Rows with a malformed code are kept, with their raw text in ``bad_code_line``. The files are
    parsed once and staged as Parquet, because jobs repeatedly scan a few columns of each table.

    Parsing is more lenient than for deliveries. Headers may use the source names, such as
    ``WTeamID``, or the table's column names, such as ``w_team_id``. Integers may be written like
    24.0. A quoted field may span lines, and a quote that does not start a field is a literal (see
    ``csv_records``). Repeated headers, as found in concatenated files, are skipped.

    Raises:
        UnreadableInputError: If a header or a required column is missing, a quote is never closed,
            or a line is invalid for any reason other than its code.
    """
    if (
        not kind.has_codes
        and (valid_df := _try_read_single_pass(spark, path, kind)) is not None
    ):
        return valid_df
    records_df, headers_df = (read_records if kind.has_codes else read_record_runs)(
        spark, path
    )
    header_expr = csv_text.strip_bom("header_text")
    headers_df = headers_df.selectExpr("file_path", f"{header_expr} AS header_text")
    _validate_required_columns(headers_df, kind)
    if kind.has_codes:
        return _validate_records(records_df, headers_df, kind)
    layout_lookup = Lookup.of(with_column_positions(headers_df, kind), "file_path")
    parsed_df = _stage_to_parquet(
        parse_chunks(join_lookups(records_df, layout_lookup), kind.fields), kind
    )
    column_names = (field.name for field in kind.fields)
    valid_df = parsed_df.where("file_path IS NULL").selectExpr(
        *column_names, "string(NULL) AS bad_code_line"
    )
    unparsed_df = parsed_df.where("line_text IS NOT NULL").select(
        "file_path", "line_text"
    )
    return (
        valid_df.union(_validate_records(unparsed_df, headers_df, kind))
        if unparsed_df.count()
        else valid_df
    )


def _try_read_single_pass(
    spark: SparkSession, path: str, kind: InputKind
) -> DataFrame | None:
    """Try the fast path of ``read_files``, returning None if it does not apply.

    All files must be well-formed and share the header of the largest file. This is checked during
    parsing, which avoids a separate scan for headers.
    """
    sample = read_leading_bytes(spark, path)
    lines = sample.removeprefix(BOM_UTF8).splitlines()
    if not lines or any_ends_inside_quote(lines[:-1] or lines):
        return None
    header_df = create_local_df(
        spark, [[lines[0].decode(errors="replace")]], "header_text string"
    )
    layout = CsvLayout(*with_column_positions(header_df, kind).first())
    line_end = detect_line_separator(sample)
    if 0 in layout.positions:
        return None
    raw_lines_df = read_raw_lines(spark, path, line_end)
    parsed_df = _stage_to_parquet(
        parse_raw_lines(raw_lines_df, line_end, layout, kind.fields), kind
    )
    if parsed_df.where("is_unusual").count():
        return None
    return parsed_df.selectExpr(
        "* EXCEPT (is_unusual)", "string(NULL) AS bad_code_line"
    )


def _validate_records(
    records_df: DataFrame, headers_df: DataFrame, kind: InputKind
) -> DataFrame:
    """Parse and validate records line by line, returning rows in the ``read_files`` schema."""
    parsed_df = (
        parse_with_headers(records_df, headers_df, kind, ["file_path"], exported=True)
        .selectExpr(
            "*", "if(reason IS NULL, NULL, struct(file_path, line_text)) AS rejected"
        )
        .drop("line_text", "file_path")
    )
    staged_df = _stage_to_parquet(parsed_df, kind)
    rejected_df = staged_df.where("reason != 'bad_code'").select("rejected.*", "reason")
    if bad_row := rejected_df.orderBy("file_path", "line_text").first():
        raise UnreadableInputError(
            f"{bad_row.file_path}: {bad_row.reason}: {bad_row.line_text[:200]}"
        )
    return staged_df.selectExpr(
        "* EXCEPT (reason, rejected)", "rejected.line_text AS bad_code_line"
    )


def read_annotated_files(
    spark: SparkSession, path: str, kind: InputKind, annotations: Sequence[str]
) -> DataFrame:
    """Read all rows as ``read_files`` does, appending a string column per annotation header.

    For example, ``Scout Note`` becomes ``scout_note``, which is null for files without that header.
    """
    column_names = [field.name for field in kind.fields]
    column_names += [re.sub(r"\W+", "_", header.lower()) for header in annotations]
    if len(set(column_names)) < len(column_names):
        raise ValueError(
            f"annotations need names of their own in {kind.table}: {annotations}"
        )
    annotation_fields = (
        Field(f"annotation_{index}", "string", header, is_optional=True)
        for index, header in enumerate(annotations)
    )
    df = read_files(
        spark, path, replace(kind, fields=(*kind.fields, *annotation_fields))
    )
    return df.drop("bad_code_line").toDF(*column_names)


def parse_with_headers(
    lines_df: DataFrame,
    headers_df: DataFrame,
    kind: InputKind,
    passthrough_cols: list[str],
    exported: bool = False,
) -> DataFrame:
    """Parse each line using the ``header_text`` of its ``file_path``.

    ``passthrough_cols`` are kept in the output. They may include the intermediate columns ``cells``
    (the split line) and ``positions`` (where the expected columns are in ``cells``).
    """
    layouts_df = headers_df.selectExpr(
        "*", f"{_fields('header_text', exported)} AS header"
    ).selectExpr(*headers_df.columns, *_layout(kind, accept_column_names=exported))
    joined_df = join_lookups(lines_df, Lookup.of(layouts_df, "file_path"))
    is_data = f"{csv_text.strip_bom('line_text')} IS DISTINCT FROM header_text"
    return _parse_lines(
        joined_df.where(is_data) if exported else joined_df,
        kind,
        passthrough_cols,
        exported,
    )


def with_column_positions(headers_df: DataFrame, kind: InputKind) -> DataFrame:
    """Add each header's ``width`` and column ``positions``; 0 marks a missing required column."""
    split_df = headers_df.selectExpr(
        "*", f"{csv_text.parse_fields_lenient('header_text')} AS header"
    )
    return split_df.selectExpr(
        *headers_df.columns, *_layout(kind, accept_column_names=True)
    )


def _stage_to_parquet(df: DataFrame, kind: InputKind) -> DataFrame:
    staging_path = new_scratch_folder(df.sparkSession, kind.table)
    df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


def _validate_required_columns(headers_df: DataFrame, kind: InputKind) -> None:
    layouts_df = with_column_positions(headers_df, kind)
    if (
        bad_layout := layouts_df.where("array_contains(positions, 0)")
        .orderBy("file_path")
        .first()
    ):
        missing = (
            field.header
            for field, pos in zip(kind.fields, bad_layout.positions)
            if not pos
        )
        raise UnreadableInputError(
            f"{bad_layout.file_path}: missing_column: {', '.join(missing)}"
        )


def _fields(line_expr: str, exported: bool) -> str:
    return (
        csv_text.parse_fields_lenient(line_expr)
        if exported
        else csv_text.fields(line_expr)
    )


def _layout(kind: InputKind, accept_column_names: bool) -> list[str]:
    """Build SQL for a header's ``width`` and the 1-based ``positions`` of the expected columns.

    A missing column has position 0 if it is required and -1 if it is optional.
    """
    positions = []
    for field in kind.fields:
        aliases = (field.header, field.name) if accept_column_names else (field.header,)
        candidates = ", ".join(
            f"nullif(array_position(header, {string_literal(name)}), 0)"
            for name in aliases
        )
        positions.append(
            f"int(coalesce({candidates}, {-1 if field.is_optional else 0}))"
        )
    return [
        "array_size(header) AS width",
        f"array({', '.join(positions)}) AS positions",
    ]


def _parse_lines(
    lines_df: DataFrame,
    kind: InputKind,
    passthrough_cols: list[str],
    exported: bool = False,
) -> DataFrame:
    """Cast the expected fields to their types and add the rejection ``reason``.

    A line has a bad number if more numeric fields are null after casting than were missing before.

    Missing values are counted with a lambda in the same projection as the casts, which makes Spark
    compile the projection field by field. A single generated method would be too large for the JVM
    to optimise.
    """
    field_exprs = []
    numeric_positions = []
    null_flags = ["0"]
    for index, field in enumerate(kind.fields):
        cell_expr = f"get(cells, positions[{index}] - 1)"
        if field.data_type == "string":
            field_exprs.append(f"{csv_text.null_if_missing(cell_expr)} AS {field.name}")
        else:
            integer_expr = csv_text.parse_integer(
                cell_expr, field.data_type, zero_decimals=exported
            )
            field_exprs.append(f"{integer_expr} AS {field.name}")
            numeric_positions.append(f"positions[{index}]")
            null_flags.append(f"int({field.name} IS NULL)")
    missing_count_expr = csv_text.count_missing(
        "cells", f"array({', '.join(numeric_positions)})"
    )
    null_key_checks = [
        "false",
        *(f"{field.name} IS NULL" for field in kind.fields if field.is_key),
    ]
    reason_expr = f"""CASE
        WHEN lacks_column THEN 'missing_column'
        WHEN NOT has_all_fields THEN 'field_count'
        WHEN {" + ".join(null_flags)} > missing_numbers THEN 'bad_number'
        WHEN {" OR ".join(null_key_checks)} THEN 'missing_key'
        WHEN NOT {kind.has_valid_code} THEN 'bad_code'
    END AS reason"""
    return (
        lines_df.selectExpr("*", f"{_fields('line_text', exported)} AS cells")
        .selectExpr(
            "*",
            *field_exprs,
            "array_contains(positions, 0) AS lacks_column",
            "array_size(cells) <=> width AS has_all_fields",
            f"{missing_count_expr} AS missing_numbers",
        )
        .selectExpr(
            *passthrough_cols,
            "line_text",
            reason_expr,
            *(field.name for field in kind.fields),
        )
    )
