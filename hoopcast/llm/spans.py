"""SQL expression builders for finding and replacing text spans within a row, without Python UDFs.

Positions are zero-based code point offsets. Spark indexes a string by scanning from its start and
appends to an array by copying it, so naive expressions take quadratic time on long texts with many
spans. These expressions run in O(n log n).
"""

from __future__ import annotations

from hoopcast.functions.expressions import string_literal

_FIXED_WIDTH_ENCODING = "'UTF-32'"
_BYTES_PER_CHAR = 4


def let(body: str, **bindings: str) -> str:
    """Return SQL for ``body`` with each binding evaluated once. A binding may use earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, combine: str = "{} + {}") -> str:
    """Return SQL for an inclusive scan (a cumulative sum by default) of non-negative integers.

    Each pass combines every element with an earlier one, doubling the offset of the previous pass.
    """
    passes = "sequence(0, int(log2(size(summands) + 1)))"
    combined = combine.format(
        "total", "coalesce(get(totals, nth - shiftleft(1, pass)), 0)"
    )
    scan_step = f"(totals, pass) -> transform(totals, (total, nth) -> {combined})"
    return let(f"reduce({passes}, summands, {scan_step})", summands=values)


def find_match_spans(text: str, pattern: str) -> str:
    """Return SQL for the ``start``, ``end`` and ``value`` of leftmost non-overlapping matches."""
    gaps = f"slice(split({text}, {string_literal(pattern)}), 1, size(found))"
    ends = prefix_scan(
        f"zip_with({gaps}, found, (gap, value) -> length(gap) + length(value))"
    )
    span = "struct(stop - length(value) AS start, stop AS end, value AS value)"
    spans = f"if(size(found) = 0, array(), zip_with(found, {ends}, (value, stop) -> {span}))"
    return let(spans, found=f"regexp_extract_all({text}, {string_literal(pattern)}, 0)")


def encode_fixed_width(text: str) -> str:
    """Return SQL that encodes text as UTF-32, so ``slice_fixed_width`` costs O(slice length)."""
    return f"encode({text}, {_FIXED_WIDTH_ENCODING})"


def slice_fixed_width(encoded: str, start: str, end: str) -> str:
    """Return SQL for substring ``[start, end)`` of ``encode_fixed_width`` output, if start >= 0."""
    byte_slice = f"substring({encoded}, {_BYTES_PER_CHAR} * ({start}) + 1, {_BYTES_PER_CHAR} * ({end} - ({start})))"
    # Decoding strips a leading byte order mark, so prepend one to preserve any in the text itself.
    return f"decode(concat(X'0000FEFF', {byte_slice}), {_FIXED_WIDTH_ENCODING})"


def replace_spans(text: str, spans: str) -> str:
    """Return SQL that substitutes each span's ``replacement`` for ``[start, end)`` in the text.

    Spans must be sorted by start. Overlapping spans are merged and use the first one's replacement.
    """
    prev_end = "coalesce(get(reach, number - 1), 0)"
    segment = f"{slice_fixed_width('wide', prev_end, 'span.start')} || span.replacement"
    segments = f"transform({spans}, (span, number) -> if(span.start < {prev_end}, '', {segment}))"
    tail = slice_fixed_width("wide", "element_at(reach, -1)", f"length({text})")
    replaced = let(
        f"array_join({segments}, '') || {tail}",
        wide=encode_fixed_width(text),
        reach=prefix_scan(f"{spans}.end", "greatest({}, {})"),
    )
    return f"if(size({spans}) = 0, {text}, {replaced})"
