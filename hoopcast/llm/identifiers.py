"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from hoopcast.functions.expressions import string_literal
from hoopcast.llm.spans import let, find_match_spans


@dataclass(frozen=True)
class IdentifierKind:
    """The detection rule for one kind of identifier.

    Attributes:
        name: The label assigned to matching spans.
        pattern: A Java regular expression, which must not match the empty string.
        canonical: A SQL expression that normalizes a match's ``value`` to its canonical form.
        is_valid: A SQL predicate on the ``canonical`` form. A match that fails it is dropped, and
            its span is not searched for an alternative match.
        needs: A substring that every match contains. Documents without it skip the regex search.
    """

    name: str
    pattern: str
    canonical: str = "lower(value)"
    is_valid: str = "true"
    needs: str = ""


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
# Luhn checksum: double every second digit from the right, then sum all the resulting digits.
_LUHN = """reduce(
    transform(split(reverse(canonical), ''), (digit, place) ->
        int(if(place % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))),
    0, (total, digit) -> total + digit) % 10 = 0"""

# Quantifiers are possessive, and a match is only attempted at the start of a run of its leading
# characters. The matches are the same, but very long runs take linear time and constant stack depth.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    IdentifierKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        canonical=r"regexp_replace(value, r'\b0+(?=[0-9])', '')",
        is_valid="forall(split(canonical, '[.]'), part -> try_cast(part AS int) <= 255)",
    ),
    IdentifierKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        canonical=_DIGITS,
        is_valid=f"if(canonical RLIKE '^.{{14,19}}$', {_LUHN}, false)",
    ),
    IdentifierKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        canonical=_DIGITS,
        is_valid="canonical RLIKE '^.{10,15}$'",
        needs="+",
    ),
)


def find_identifiers(
    text: str, kinds: Sequence[IdentifierKind] = IDENTIFIER_KINDS
) -> str:
    """Build a SQL expression for the array of valid identifiers in ``text``, ordered by kind.

    Each element has a ``start``, the ``rank`` of its kind, an ``end``, the ``kind`` and its
    ``canonical`` form. Identifiers of different kinds may overlap.
    """
    return f"concat({', '.join(_find_identifiers_of_kind(text, *ranked_kind) for ranked_kind in enumerate(kinds))})"


def _find_identifiers_of_kind(text: str, rank: int, kind: IdentifierKind) -> str:
    identifier_expr = (
        f"struct(hit.start, {rank} AS rank, hit.end, {string_literal(kind.name)} AS kind, "
        f"{let(kind.canonical, value='hit.value')} AS canonical)"
    )
    matches_expr = (
        f"transform({find_match_spans(text, kind.pattern)}, hit -> {identifier_expr})"
    )
    valid_matches_expr = f"filter({matches_expr}, hit -> {let(kind.is_valid, canonical='hit.canonical')})"
    return f"if(contains({text}, {string_literal(kind.needs)}), {valid_matches_expr}, array())"
