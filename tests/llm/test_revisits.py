"""Test revisit resolution on hand-built records and its as-of join against a linear search."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from hoopcast.llm.queries import build_revisit_report
from hoopcast.llm.revisits import resolve_revisits
from hoopcast.llm.warc import canonicalize_url, parse_records
from hoopcast.runtime import create_local_df

PROFILE_HEADER_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"


def make_warc_record(
    record_id, url, second, status, headers=(), payload=b"", kind=None, more=()
):
    """Build a synthetic WARC record as bytes."""
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
    block = block if status else b""
    fields = [
        "WARC/1.1",
        f"WARC-Type: {kind or ('revisit' if status == 304 else 'response')}",
        *([f"WARC-Record-ID: {record_id}"] if record_id else []),
        *([f"warc-target-uri: {url}"] if url else []),
        f"WARC-Date: 2024-03-10T07:00:{second:02}Z",
        *more,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*fields, "", ""]).encode() + block + b"\r\n\r\n"


def collect_resolved_revisits(spark, records):
    parsed_df = parse_records(
        create_local_df(spark, zip(records), "record binary").repartition(3)
    )
    clashing_columns_df = parsed_df.selectExpr(
        "*", "1 AS url", "1 AS salt", "1 AS response_id", "1 AS outcome"
    )
    return resolve_revisits(clashing_columns_df).collect()


def test_canonicalize_url(spark):
    expected = {
        "HTTPS://me@WWW.Example.ORG:443?b=2&utm_source=x&a=1&#top": "example.org/?a=1&b=2",
        " <http://example.org./A/b?gclid=1> ": "example.org/A/b",
        "http://example.org:8080/?ref=a@b": "example.org:8080/?ref=a@b",
        "ftp://example.org/f": "ftp://example.org/f",
        "example.org/x": "example.org/x",
        **dict.fromkeys(("a.org/%7Eme?%41=1", "a.org/%7eme?A=%31"), "a.org/~me?A=1"),
        "a.org/%2f%c3%a9%257e%zz%": "a.org/%2F%C3%A9%257e%zz%",
        **dict.fromkeys(("a.org/x/../y", "a.org/../a/./b/%2E%2E/../y"), "a.org/y"),
        **dict.fromkeys(("a.org/x//..", "a.org/x/.", "a.org/x/y/.."), "a.org/x/"),
        "a.org//..x/...": "a.org//..x/...",
        "/no/host": None,
        "": None,
        None: None,
    }
    urls_df = create_local_df(spark, zip(expected), "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(F.col("url"))).collect())
        == expected
    )


def test_validator_matching_and_edge_case_records(spark):
    strong_etag = 'ETag: "a"'
    weak_etag = 'etag: W/"a"'
    other_etag = 'ETag: "b"'
    monday = "Last-Modified: Mon"
    friday = "Last-Modified: Fri"
    cases = [
        ([strong_etag, monday], [strong_etag, friday], "resolved", "etag"),
        ([strong_etag], [weak_etag], "resolved", "etag"),
        ([weak_etag], [weak_etag], "resolved", "etag"),
        ([weak_etag], [strong_etag], "validator_mismatch", "etag"),
        ([strong_etag, monday], [other_etag, monday], "validator_mismatch", "etag"),
        ([strong_etag, monday], [monday], "resolved", "last_modified"),
        ([monday], [friday], "validator_mismatch", "last_modified"),
        ([monday], [strong_etag], "no_common_validator", None),
        ([], [], "resolved", "none"),
    ]
    records = [None, b"", b"\xff not a record"]
    expected = []
    for n, (response_headers, revisit_headers, *resolution) in enumerate(cases):
        records.append(
            make_warc_record(
                f"full{n}", f"a.org/{n}", 1, 200, response_headers, b"body"
            )
        )
        records.append(
            make_warc_record(
                f"again{n}", f"https://www.a.org/{n}#x", 2, 304, revisit_headers
            )
        )
        expected.append((f"again{n}", *resolution, f"full{n}"))
    records += [
        *records[-2:],
        make_warc_record("error", "a.org/8", 3, 404),
        make_warc_record("cut", "a.org/8", 3, 200, more=["WARC-Truncated: length"]),
        make_warc_record(
            "a byte short", "a.org/8", 3, 200, payload=b"body"
        ).removesuffix(b"y\r\n\r\n"),
        make_warc_record("unclosed", "b.org", 3, 200, payload=b"body").removesuffix(
            b"\r\n\r\n"
        ),
        make_warc_record("after", "b.org", 4, 304),
        make_warc_record(None, "a.org/8", 3, 200),
        make_warc_record("nowhere", None, 1, 200),
        make_warc_record(
            "same",
            "a.org/8",
            4,
            200,
            kind="revisit",
            more=[PROFILE_HEADER_PREFIX + "identical-payload"],
        ),
        make_warc_record(
            "bare",
            "a.org/8",
            5,
            None,
            kind="revisit",
            more=[PROFILE_HEADER_PREFIX + "server-not-modified"],
        ),
        make_warc_record("plain", "a.org/8", 5, 304, kind="response"),
        make_warc_record("early", "a.org/8", 1, 304),
        make_warc_record("timeless", "a.org/8", 99, 304),
        make_warc_record("urlless", None, 9, 304),
    ]
    expected += [
        (record_id, "resolved", "none", "full8")
        for record_id in ("again8", "bare", "plain")
    ]
    expected += [
        (record_id, "no_earlier_response", None, None)
        for record_id in ("early", "timeless", "urlless")
    ]
    expected += [("after", "resolved", "none", "unclosed")]
    rows = collect_resolved_revisits(spark, records)
    actual = [
        (row.record_id, row.outcome, row.validator, row.response_id) for row in rows
    ]
    assert sorted(actual) == sorted(expected)
    assert all(
        row.payload == (b"body" if row.outcome == "resolved" else None) for row in rows
    )
    assert collect_resolved_revisits(spark, []) == []


def test_merges_only_allowed_headers_and_preserves_payload(spark):
    payload = b"\xff\x00\r\n\r\n" * 400_000
    response_headers = [
        "Content-Length: 9",
        "Vary: a",
        "Vary: b",
        "Server: one",
        "\ttwo",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        "content-length: 0",
        "VARY: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 3",
    ]
    revisit_headers += ["Content-Encoding: gzip"]
    records = [
        make_warc_record("a", "a.org", 1, 200, response_headers, payload),
        make_warc_record("b", "a.org/", 2, 304, revisit_headers),
    ]
    (row,) = collect_resolved_revisits(spark, records)
    assert (row.status, row.payload) == (200, payload)
    header_lines = [": ".join(header) for header in row.headers]
    assert header_lines == ["Content-Length: 9", "Server: one two", "VARY: c", "Age: 3"]


def test_as_of_join_resolves_skewed_url_across_slices(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("hoopcast.llm.revisits.CAPTURES_PER_SLICE", 8)
    rng = random.Random(22)
    captures = [
        (
            f"{n:04}",
            rng.choice(["hot.org", f"{n % 9}.org"]),
            rng.randrange(60),
            rng.random() < 0.02,
        )
        for n in range(1_200)
    ]
    captures += [("tie1", "hot.org", 58, True), ("tie2", "hot.org", 58, True)]
    captures += [(f"flood{n}", "hot.org", 59, False) for n in range(600)]
    responses = sorted(
        (second, record_id, url)
        for record_id, url, second, is_full in captures
        if is_full
    )
    expected = {
        record_id: next(
            (n for s, n, u in reversed(responses) if u == url and s < second), None
        )
        for record_id, url, second, is_full in captures
        if not is_full
    }
    records = [
        make_warc_record(
            record_id,
            url,
            second,
            200 if is_full else 304,
            payload=record_id.encode() * is_full,
        )
        for record_id, url, second, is_full in captures
    ]
    rows = collect_resolved_revisits(spark, records)
    assert len(rows) == len(expected)
    assert {
        row.record_id: row.payload and row.payload.decode() for row in rows
    } == expected


def test_report_includes_merged_headers_and_payload_digest(spark):
    records = [
        make_warc_record(
            "full", "a.org/%7Ex/../y", 1, 200, ['ETag: "a"', "Age: 1"], b"body"
        ),
        make_warc_record("again", "a.org/y", 2, 304, ['ETag: "a"', "Age: 2"]),
    ]
    (row,) = build_revisit_report(
        create_local_df(spark, zip(records), "record binary")
    ).collect()
    assert (row.record_id, row.outcome, row.response_id) == (
        "again",
        "resolved",
        "full",
    )
    assert sorted(row.headers.splitlines()) == ["Age: 2", 'ETag: "a"']
    assert row[-2:] == (4, sha256(b"body").hexdigest())
