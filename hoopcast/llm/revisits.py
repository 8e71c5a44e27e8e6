"""Resolve "not modified" revisit records in a web archive to the content they refer to.

A crawler that gets a 304 stores no payload. The content comes from the latest prior full response
for the same canonical URL, provided that the validators match, with headers updated from the 304
(RFC 9111, sections 3.2 and 4.3.4).

The as-of join globally sorts only URLs, timestamps and ids, then applies a window over bounded
slices, so even a URL with a third of all captures causes no task skew. Payloads are shuffled once,
and replicated only for hot keys: responses with too many revisits for a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.functions.expressions import to_columns
from hoopcast.llm.tables import checkpoint_rows, checkpoint_and_count
from hoopcast.llm.warc import canonicalize_url
from hoopcast.operators.ordering import with_sort_id
from hoopcast.operators.skew import (
    counted_hot_keys,
    replicate_per_salt,
    with_origin_partition,
    with_salt,
)

CAPTURES_PER_SLICE = 8_192

# Connection-specific headers, dropped from both the stored response and the 304.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)
# Headers that describe the stored payload. A 304 must not override them.
PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
)

_IS_FULL_RESPONSE = (
    "record_type = 'response' AND status IN (200, 203) AND record_id IS NOT NULL "
    "AND truncated IS NOT TRUE"
)
_IS_REVISIT = (
    "record_type IN ('revisit', 'response') AND status = 304 "
    "OR record_type = 'revisit' AND contains(profile, '/server-not-modified')"
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in records with the ``warc.parse_records`` schema.

    Each row has the revisit's ``record_id``, canonical ``url`` and ``captured_at``, and the
    ``response_id`` and ``response_at`` of the latest strictly earlier full response, with timestamp
    ties broken by the highest id. Its ``outcome`` is

    * ``resolved``, if the ETags match (falling back to Last-Modified) or neither message has a
      validator; ``validator`` records which. Only this sets ``status``, ``headers`` and ``payload``.
    * ``validator_mismatch``, if the common validator differs. A strong ETag on the revisit does not
      match a weak stored one.
    * ``no_common_validator``, if validators are present but the messages have no type in common.
    * ``no_earlier_response``, which includes revisits with a null URL or timestamp.

    Errors, redirects, truncated responses and those missing an id, URL or timestamp are not full
    responses. Duplicate revisits are resolved separately, and responses are deduplicated by id.

    Payloads of any length pass through unchanged, null headers are treated as empty, other columns
    are ignored, and empty input returns no rows.
    """
    revisits, n_revisits = checkpoint_and_count(_match_latest_prior_response(records))
    join_key = ["response_id"]
    hot_keys = counted_hot_keys(
        revisits.groupBy(*join_key).count(), join_key, n_revisits
    )
    responses = records.where(_IS_FULL_RESPONSE).selectExpr(
        "record_id AS response_id", "status", "headers AS stored_headers", "payload"
    )
    dedup_window = Window.partitionBy(*join_key, "salt").orderBy(F.xxhash64("payload"))
    deduped_responses = (
        replicate_per_salt(responses, join_key, hot_keys)
        .withColumn("copy", F.row_number().over(dedup_window))
        .where("copy = 1")
    )
    new_headers, stored_headers = (
        F.coalesce(name, F.array()) for name in ("headers", "stored_headers")
    )
    is_resolved = F.col("outcome") == "resolved"
    return (
        with_salt(with_origin_partition(revisits), join_key, hot_keys)
        .join(deduped_responses, [*join_key, "salt"], "left")
        .withColumns(
            _extract_validators(new_headers, "new")
            | _extract_validators(stored_headers, "old")
        )
        .selectExpr(
            "*",
            """CASE WHEN response_id IS NULL THEN NULL
                    WHEN new_tag IS NOT NULL AND old_tag IS NOT NULL THEN 'etag'
                    WHEN new_date IS NOT NULL AND old_date IS NOT NULL THEN 'last_modified'
                    WHEN coalesce(new_tag, old_tag, new_date, old_date) IS NULL THEN 'none'
               END AS validator""",
            """CASE WHEN response_id IS NULL THEN 'no_earlier_response'
                    WHEN validator IS NULL THEN 'no_common_validator'
                    WHEN validator = 'etag' AND new_tag NOT IN (old_tag, 'W/' || old_tag)
                      OR validator = 'last_modified' AND new_date != old_date
                    THEN 'validator_mismatch'
                    ELSE 'resolved'
               END AS outcome""",
        )
        .select(
            *("record_id", "url", "captured_at", "outcome", "validator"),
            *("response_id", "response_at"),
            F.when(is_resolved, F.col("status")).alias("status"),
            F.when(is_resolved, merge_headers(stored_headers, new_headers)).alias(
                "headers"
            ),
            F.when(is_resolved, F.col("payload")).alias("payload"),
        )
    )


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Return the stored headers that the 304 does not replace, followed by those it may update.

    Names are matched case-insensitively, and a new header replaces all stored ones of that name.
    """
    updates = _drop_headers(
        _filter_end_to_end_headers(new_headers), F.lit(list(PAYLOAD_HEADERS))
    )
    # Bind the updates to a lambda variable via a one-element array so they are evaluated only once.
    return F.transform(
        F.array(updates),
        lambda new: F.concat(
            _drop_headers(
                _filter_end_to_end_headers(stored_headers), _get_header_names(new)
            ),
            new,
        ),
    )[0]


def _match_latest_prior_response(records: DataFrame) -> DataFrame:
    """As-of join each revisit to its latest prior response's ``response_id`` and ``response_at``."""
    captures = checkpoint_rows(
        records.where(f"({_IS_FULL_RESPONSE}) OR ({_IS_REVISIT})").select(
            "record_id",
            canonicalize_url(F.col("target_uri")).alias("url"),
            "captured_at",
            *to_columns(
                f"({_IS_FULL_RESPONSE}) IS TRUE AS is_full",
                f"if({_IS_FULL_RESPONSE}, NULL, headers) AS headers",
            ),
        )
    ).where("NOT is_full OR url IS NOT NULL AND captured_at IS NOT NULL")
    # On timestamp ties revisits sort before responses, so they match only strictly earlier ones.
    sorted_captures = checkpoint_rows(
        with_sort_id(captures, ["url", "captured_at", "is_full", "record_id"])
    )
    sliced_captures = sorted_captures.selectExpr(
        "*",
        f"sort_id DIV {CAPTURES_PER_SLICE} AS slice",
        "if(is_full, struct(sort_id, record_id, captured_at), NULL) AS response",
    )
    # Seed each slice of a URL with the last response carried over from its preceding slices.
    prior_slices_window = "PARTITION BY url ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carryover_responses = (
        sliced_captures.groupBy("url", "slice")
        .agg(F.max("response").alias("response"))
        .selectExpr(
            "url", "slice", f"max(response) OVER ({prior_slices_window}) AS response"
        )
        .where("response IS NOT NULL")
        .selectExpr("*", "response.sort_id")
    )
    running_window = "PARTITION BY url, slice ORDER BY sort_id ROWS UNBOUNDED PRECEDING"
    return (
        sliced_captures.unionByName(carryover_responses, allowMissingColumns=True)
        .selectExpr("*", f"last(response, true) OVER ({running_window}) AS latest")
        .where("NOT is_full")
        .selectExpr(
            *("record_id", "url", "captured_at", "headers"),
            *("latest.record_id AS response_id", "latest.captured_at AS response_at"),
        )
    )


def _extract_validators(headers: Column, prefix: str) -> dict[str, Column]:
    return {
        f"{prefix}_tag": F.get(_get_header_values(headers, "etag"), 0),
        f"{prefix}_date": F.get(_get_header_values(headers, "last-modified"), 0),
    }


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(
        headers, lambda h: (F.lower(h["name"]) == name) & (h["value"] != "")
    )["value"]


def _get_header_names(headers: Column) -> Column:
    return F.transform(headers, lambda header: F.lower(header["name"]))


def _filter_end_to_end_headers(headers: Column) -> Column:
    """Drop hop-by-hop headers, including any listed in the message's Connection header."""
    connection_options = F.split(
        F.lower(F.array_join(_get_header_values(headers, "connection"), ",")),
        r"\s*,\s*",
    )
    return _drop_headers(
        headers, F.concat(F.lit(list(HOP_BY_HOP_HEADERS)), connection_options)
    )


def _drop_headers(headers: Column, lowercase_names: Column) -> Column:
    def exclude_names(names: Column) -> Column:
        return F.filter(
            headers, lambda header: ~F.array_contains(names, F.lower(header["name"]))
        )

    return F.transform(F.array(lowercase_names), exclude_names)[0]
