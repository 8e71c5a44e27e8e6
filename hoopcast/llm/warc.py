"""WARC (ISO 28500) record parsing and URL canonicalization using built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANK_LINE = "\r\n\r\n"
# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"
# Captures scheme, host, path and query. Some archives wrap the URL in angle brackets.
_URL_PATTERN = (
    r"^<?(?:([A-Za-z][\w+.-]*)://)?(?:[^/?#@]*@)?([^/?#>]*)([^?#>]*)(?:\?([^#>]*))?"
)
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
_UNRESERVED_PATTERN = "[A-Za-z0-9._~-]"
_HEADER_PATTERN = r"\n([^:\s]+):[ \t]*([^\r]*\S|)"


def parse_records(raw_df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse rows that each contain one uncompressed WARC record with an HTTP response.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``captured_at``, ``profile``,
    ``truncated``, the HTTP ``status``, the ``headers`` as ordered (name, value) pairs and the
    ``payload``. Missing or malformed fields are null, so a bad record never fails the job. A record
    is ``truncated`` if it has a ``WARC-Truncated`` header or ends before its ``Content-Length``.
    """
    record_text = F.col("record").cast("string")
    header_end = F.octet_length(F.substring_index(record_text, _BLANK_LINE, 2))
    split_df = _select_with_barrier(
        _select_with_barrier(raw_df, record=F.col(record_col).cast("binary")),
        record=F.col("record"),
        warc_head=F.substring_index(record_text, _BLANK_LINE, 1),
        payload_start=header_end + len(_BLANK_LINE) + 1,
    )
    block_start = F.octet_length("warc_head") + len(_BLANK_LINE) + 1
    payload_start = F.col("payload_start")
    http_head = F.substring("record", block_start, payload_start - block_start).cast(
        "string"
    )
    parsed_df = _select_with_barrier(
        split_df,
        **{name: F.col(name) for name in split_df.columns},
        http_head=F.regexp_replace(http_head, r"\r\n[ \t]+", " "),
        record_type=F.lower(_extract_warc_field("WARC-Type")),
        status=F.regexp_extract(http_head, r"^HTTP/\S+ +(\d{3})", 1).try_cast("int"),
    )
    block_end = block_start + _extract_warc_field("Content-Length").try_cast(
        "int"
    ).cast("bigint")
    payload = F.substring(
        "record", payload_start, (block_end - payload_start).try_cast("int")
    )
    is_incomplete = F.coalesce(F.length("record") < block_end - 1, F.lit(False))
    names, values = (
        F.regexp_extract_all("http_head", F.lit(_HEADER_PATTERN), group)
        for group in (1, 2)
    )
    return parsed_df.select(
        _extract_warc_field("WARC-Record-ID").alias("record_id"),
        "record_type",
        _extract_warc_field("WARC-Target-URI").alias("target_uri"),
        _extract_warc_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        _extract_warc_field("WARC-Profile").alias("profile"),
        (_extract_warc_field("WARC-Truncated").isNotNull() | is_incomplete).alias(
            "truncated"
        ),
        "status",
        F.arrays_zip(names.alias("name"), values.alias("value")).alias("headers"),
        payload.alias("payload"),
    )


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    HTTP and HTTPS are treated as equivalent. The host is lowercased and stripped of user info,
    ``www.`` and default ports. The fragment and tracking parameters are removed, and the remaining
    parameters are sorted. Path case is preserved, and an empty path becomes ``/``. Percent-encoding
    and dot segments are normalized per RFC 3986.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL_PATTERN, n) for n in (1, 2, 3, 4)
    )
    scheme = F.regexp_replace(
        F.concat(F.lower(scheme), F.lit("://")), "^(https?)?://", ""
    )
    host = F.regexp_replace(F.lower(host), r"^www\.|\.?(:80|:443|:)?$", "")
    params = F.split(_normalize_percent_encoding(query), "&")
    content_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(content_params), "&"), F.lit(""))
    path_and_query = F.concat_ws(
        "?", _remove_dot_segments(_normalize_percent_encoding(path)), query
    )
    return F.concat(scheme, F.nullif(host, F.lit("")), path_and_query)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalize_part(part: Column) -> Column:
        hex_digits = F.upper(F.substring(part, 2, 2))
        character = F.char(F.conv(hex_digits, 16, 10).cast("int"))
        decoded = F.when(character.rlike(_UNRESERVED_PATTERN), character)
        normalized = F.concat(
            decoded.otherwise(F.concat(F.lit("%"), hex_digits)),
            F.substr(part, F.lit(4)),
        )
        return F.when(part.rlike(f"^{_PERCENT_ESCAPE_PATTERN}"), normalized).otherwise(
            part
        )

    return F.array_join(
        F.transform(F.split(text, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalize_part), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..``. A path ending in either is a directory and gets a trailing ``/``."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*+\z", ""))
        return parent.when(segment == ".", acc).otherwise(
            F.concat_ws("/", acc, segment)
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), F.lit(2)), "/"
    )
    return F.reduce(segments, F.lit(""), apply_segment)


def _extract_warc_field(name: str) -> Column:
    value = F.regexp_extract("warc_head", rf"(?i)\n{name}:[ \t]*([^\r]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def _select_with_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select through a generator so Spark does not re-evaluate the columns in downstream filters."""
    row_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(F.inline_outer(F.array(row_struct)))
