"""CSV parsing in SQL: strict for deliveries, lenient (spreadsheet-style) for hand-edited files.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. Senders
can order columns freely and need accurate error reports, so lines are parsed with these expressions
instead. The patterns use possessive quantifiers to keep matching linear on very long lines.
"""

# The content allowed between a field's quotes.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_STRICT_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'

# In lenient parsing, a quote opens only at the start of a field, and anything after the closing
# quote is literal text. The second pattern also matches a field with an unterminated quote.
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\r\n]*+'
_LENIENT_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\r\n]*+'
_LINE_END = r"(?:\r\n?+|\n)"

# Strings that represent a missing value.
NULL_VALUES = ("", "NA", "NaN")


def strip_bom(text: str) -> str:
    """Return SQL that strips a leading byte order mark from the text."""
    return rf"if(startswith({text}, '\uFEFF'), substring({text}, 2), {text})"


def split_lines(text: str) -> str:
    """Return SQL that splits a file into an array of non-empty lines, without line endings."""
    return rf"array_remove(split({strip_bom(text)}, r'\r?\n'), '')"


def fields(line: str) -> str:
    """Return SQL that parses a line into an array of unquoted fields; null if quoting is malformed."""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'\A{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z' THEN transform(
            regexp_extract_all(concat({line}, ','), r'({_STRICT_FIELD}),', 1),
            f -> if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f))
    END"""


def parse_fields_lenient(record: str) -> str:
    """Return SQL that parses a complete record into unquoted fields, keeping stray quotes as text."""
    quoted, suffix = (
        f"""regexp_extract(f, r'(?s)"({_QUOTED_CONTENT})"(.*)', {n})""" for n in (1, 2)
    )
    return f"""if(NOT contains({record}, '"'), split({record}, ','), transform(
        regexp_extract_all(concat({record}, ','), r'({_LENIENT_FIELD}),', 1),
        f -> if(startswith(f, '"'), replace({quoted}, '""', '"') || {suffix}, f)))"""


def split_records(text: str) -> str:
    """Return SQL that splits text into non-empty records; the last may have an unterminated quote."""
    records = (
        f"regexp_extract_all({text}, r'{_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+', 0)"
    )
    has_line_end = rf"contains({text}, '\r') OR contains({text}, '\n')"
    return f"array_remove(if({has_line_end}, {records}, array({text})), '')"


def extract_first_record(text: str) -> str:
    """Return SQL for the first element of ``split_records``, without splitting the remaining text."""
    return rf"regexp_extract({text}, r'\A[\r\n]*+({_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+)', 1)"


def split_records_keep_ends(text: str) -> str:
    """Like ``split_records``, but keep line endings, which also preserves empty lines."""
    record_pattern = f"{_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+{_LINE_END}?+"
    return f"array_remove(regexp_extract_all({text}, r'{record_pattern}', 0), '')"


def count_line_ends(text: str) -> str:
    """Return SQL that counts the line endings (LF, CRLF or CR) in the text."""
    return f"regexp_count({text}, r'{_LINE_END}')"


def ends_inside_quote(text: str) -> str:
    """Return a SQL predicate: the text, starting at a record boundary, ends inside a quoted field."""
    closed_pattern = rf"r'\A{_CLOSED_FIELD}(?:[,\r\n]{_CLOSED_FIELD})*+\z'"
    return f"""(contains({text}, '"') AND NOT regexp_like({text}, {closed_pattern}))"""


def has_complete_record(text: str) -> str:
    """Return a SQL predicate: the text, starting at a record boundary, contains that entire record."""
    return rf"regexp_like({text}, r'\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+(?!,)')"


def has_unescaped_quote(text: str) -> str:
    """Return a SQL predicate: the text has an unescaped quote, so is invalid inside a quoted field."""
    return f"""contains(replace({text}, '""'), '"')"""


def null_if_missing(field: str) -> str:
    """Return SQL for the field's text, or null if it is one of ``NULL_VALUES``."""
    return f"if({field} IN {NULL_VALUES}, NULL, {field})"


def count_missing(cells: str, positions: str) -> str:
    """Return SQL that counts the missing values among a line's fields at the given 1-based positions."""
    missing = f"filter({positions}, position -> get({cells}, int(position) - 1) IN {NULL_VALUES})"
    return f"if(arrays_overlap({cells}, array{NULL_VALUES}), size({missing}), 0)"


def parse_integer(field: str, data_type: str, zero_decimals: bool = False) -> str:
    """Return SQL that parses the field as an integer; null unless it is plain digits that fit the type.

    ``zero_decimals`` also accepts values like 24.0, as spreadsheets and pandas write whole numbers.
    """
    suffix_pattern = r"(?:\.0++)?" if zero_decimals else ""
    digits = f"substring_index({field}, '.', 1)" if zero_decimals else field
    return rf"if({field} RLIKE r'\A-?[0-9]++{suffix_pattern}\z', try_cast({digits} AS {data_type}), NULL)"
