"""Removing personal data, and the terms that would give it away, in built-in functions only.

Masking an address is not enough if the name beside it occurs nowhere else. So every identifier is
a protected entity ``c``, and the corpus shows how much each term ``t`` discloses of it (Sánchez and
Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016)::

    disclosure = PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / log(1 / p(c))

That is 0 for a term which says nothing of the entity, and 1 for one which only ever stands near it.
A term that reaches the threshold is generalised to the first of these that discloses too little of
any entity: a category that holds it, such as ``[town]``, or its longest beginning, as ``90210``
might be to ``90*``. If none is safe, it is removed.

Probabilities are shares of all documents. But documents that mention an entity amid the very same
terms, as copies do, are one piece of evidence about it and count once.

Only the surroundings of identifiers are shuffled. Of all other words, just those that a Bloom
filter admits are counted or looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.expressions import double_literal, to_columns, string_literal
from hoopcast.llm.bloom import BloomFilter, attach_to_few
from hoopcast.llm.identifiers import IDENTIFIER_KINDS, IdentifierKind, find_identifiers
from hoopcast.llm.spans import (
    slice_fixed_width,
    let,
    replace_spans,
    prefix_scan,
    encode_fixed_width,
)
from hoopcast.llm.tables import (
    TEXT_KEY,
    keyed_texts,
    replace_text,
    checkpoint_rows,
    checkpoint_and_count,
    select_texts,
)
from hoopcast.operators.skew import Lookup, counted_hot_keys, salted_join

# The kind of the spans that cover revealing terms.
TERM_KIND = "term"


@dataclass(frozen=True)
class TermCategory:
    """A concept that occurs wherever any of its terms does, and may stand for them as ``[name]``.

    Its terms are those that the Java regular expression matches as a whole, in lower case.
    """

    name: str
    pattern: str


@dataclass(frozen=True)
class SanitisationPolicy:
    """What is protected, and how strictly.

    Attributes:
        kinds: The identifiers to protect. Add a kind to protect names or topics of your own.
        reach: A term occurs with an identifier if it lies within so many characters of it.
        threshold: The disclosure from which a term must go. At 1, only terms go that never occur
            without their entity; lower values also touch documents that hold no identifier.
        min_contexts: A term seen in fewer different surroundings of an entity may stand there by
            chance, and goes only at a disclosure of 1.
        prefix_lengths: The lengths of the beginnings that a term may be generalised to.
        categories: A taxonomy, from the narrowest concepts to the broadest. They are tried in this
            order, and before any beginning.
    """

    kinds: tuple[IdentifierKind, ...] = IDENTIFIER_KINDS
    reach: int = 120
    threshold: float = 0.9
    min_contexts: int = 2
    prefix_lengths: tuple[int, ...] = (4, 2)
    categories: tuple[TermCategory, ...] = ()

    def __post_init__(self) -> None:
        if not self.kinds or not 0 < self.threshold <= 1:
            raise ValueError(
                "a policy needs a kind to protect, and a threshold above 0 up to 1"
            )


def find_revealing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Every ``term`` that discloses too much of an entity, with its ``replacement``.

    Terms are lower-cased runs of letters, marks and digits. ``disclosure`` is the term's highest
    for any entity, and one exactly at the threshold is too much. An empty replacement removes the
    term. An entity that every document mentions holds no information to disclose.

    Empty and null texts count as documents without terms, and long texts are read whole. Repeated
    rows add no evidence. Rows without an id are skipped, other columns are ignored, and an empty
    table gives no terms.
    """
    corpus = select_texts(docs)
    pairs, n_pairs = checkpoint_and_count(_count_co_occurrences(corpus, policy))
    forms = corpus.selectExpr(
        f"explode({_expand_term_forms(_terms('text'), policy)}) AS form"
    )
    having = (
        BloomFilter.of(pairs, ["form"], n_pairs).admitted(forms).groupBy("form").count()
    )
    doubt = "ln((count - joint_docs + joint_contexts) / joint_contexts)"
    information = (
        f"ln(({corpus.count()} - entity_docs + entity_contexts) / entity_contexts)"
    )
    threshold = f"if(joint_contexts < {policy.min_contexts}, 1, {double_literal(policy.threshold)})"
    revealing = checkpoint_rows(
        salted_join(pairs, having, ["form"], "inner")
        .selectExpr("*", f"1 - try_divide({doubt}, {information}) AS disclosure")
        .where(f"disclosure >= {threshold}")
        .groupBy("form")
        .agg(*to_columns("max(disclosure) AS disclosure"))
    )
    shorter = f"filter(sort_array({_prefix_lengths_sql(policy)}, false), n -> n < length(form))"
    beginnings = f"transform({shorter}, n -> left(form, n) || '*')"
    options = ", ".join(
        [*_match_categories("array(form)", policy), beginnings, "array('')"]
    )
    candidates = revealing.where("right(form, 1) NOT IN ('*', ']')").selectExpr(
        "form AS term", "disclosure", f"posexplode(concat({options})) AS (rank, option)"
    )
    safe = salted_join(
        candidates, revealing.selectExpr("form AS option"), ["option"], "left_anti"
    )
    return safe.groupBy("term", "disclosure").agg(
        *to_columns("min_by(option, rank) AS replacement")
    )


def sanitise(
    docs: DataFrame, terms: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Each document's ``spans`` of identifiers and ``revealing_terms``, and its ``sanitised`` text.

    The terms may come from another corpus. A span has a ``kind``, a ``start`` and an exclusive
    ``end`` in code points, and a ``replacement``: for an identifier its kind, as in ``[email]``.
    Spans are ordered by start, and on a tie as the policy lists their kinds, with terms last. Those
    that overlap are replaced together, by the first of them.

    An empty or null text has no spans and becomes the empty text. Long texts are read whole, and
    repeated rows are each reported. Rows without an id are skipped, other columns are ignored, and
    an empty table gives no rows.
    """
    marked = _with_spans(keyed_texts(docs), terms, policy)
    return marked.selectExpr(
        "doc_id", "spans", f"{replace_spans('text', 'spans')} AS sanitised"
    )


def sanitise_documents(
    docs: DataFrame,
    terms: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """The rows of ``docs``, with all their columns, and the ``text`` that ``sanitise`` makes.

    ``length_column`` is set to its characters; no other column is searched or changed. A document
    without a span, or with a null or empty text, is returned as it came. Other odd rows are treated
    as in ``sanitise``.
    """
    marked = _with_spans(
        keyed_texts(docs, F.struct("*").alias("document")), terms, policy
    )
    text = f"if(size(spans) = 0, NULL, {replace_spans('text', 'spans')}) AS text"
    return replace_text(
        marked.selectExpr("document", text), F.col("text"), length_column
    )


def _with_spans(
    corpus: DataFrame, terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    masked = "struct(id.start, id.rank, id.end, id.kind, '[' || id.kind || ']' AS replacement)"
    generalised = (
        f"struct(coalesce(get(next, use.number - 1), 0) AS start, {len(policy.kinds)} AS rank, "
        f"next[use.number] - 1 AS end, '{TERM_KIND}' AS kind, use.replacement)"
    )
    next_starts = prefix_scan(
        f"transform(split({_blank_non_term_chars('text')}, ' '), term -> length(term) + 1)"
    )
    term_spans = let(f"transform(uses, use -> {generalised})", next=next_starts)
    spans = f"""sort_array(concat(
        transform({find_identifiers("text", policy.kinds)}, id -> {masked}),
        if(uses IS NULL, array(), {term_spans})))"""
    return attach_to_few(corpus, _find_term_occurrences(corpus, terms)).selectExpr(
        *corpus.columns,
        f"transform({spans}, s -> struct(s.kind, s.start, s.end, s.replacement)) AS spans",
    )


def _count_co_occurrences(corpus: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Per ``form`` of a term and entity near it: the documents and contexts of that, and of both.

    The entities are not named, so that the many with the same counts give one row.
    """
    # The text is padded with a space, and each side is cut one character too wide. The outermost
    # pieces, which are either empty or only part of a term, can then always be dropped.
    sides = (
        slice_fixed_width(
            "wide", f"greatest(id.start - {policy.reach}, 0)", "id.start + 2"
        ),
        slice_fixed_width("wide", "id.end", f"id.end + {policy.reach + 2}"),
    )
    inner = (
        let("slice(cut, 2, greatest(size(cut) - 2, 0))", cut=_terms(side))
        for side in sides
    )
    mention = f"struct(xxhash64(id.kind, id.canonical) AS entity, concat({', '.join(inner)}) terms)"
    described = let(
        f"transform(ids, id -> {mention})",
        wide=encode_fixed_width("' ' || text || ' '"),
    )
    found = let(
        f"if(size(ids) = 0, NULL, {described})",
        ids=find_identifiers("text", policy.kinds),
    )
    numbered = corpus.selectExpr("monotonically_increasing_id() AS row_id", "text")
    contexts, n_contexts = checkpoint_and_count(
        checkpoint_rows(numbered.selectExpr("row_id", f"inline({found})"))
        .groupBy("row_id", "entity")
        .agg(
            *to_columns(
                "sort_array(array_except(flatten(collect_list(terms)), array(''))) AS terms"
            )
        )
        .groupBy("entity", "terms")
        .agg(*to_columns("count(*) AS copies"))
    )
    mentions = to_columns("count(*) AS entity_contexts", "sum(copies) AS entity_docs")
    entities = checkpoint_rows(contexts.groupBy("entity").agg(*mentions))
    hot = counted_hot_keys(entities, ["entity"], n_contexts, "entity_contexts")
    return (
        salted_join(contexts, entities, ["entity"], "inner", hot)
        .selectExpr(
            *entities.columns,
            "copies",
            f"explode({_expand_term_forms('terms', policy)}) AS form",
        )
        .groupBy(*entities.columns, "form")
        .agg(*to_columns("count(*) AS joint_contexts", "sum(copies) AS joint_docs"))
        .drop("entity")
        .distinct()
    )


def _find_term_occurrences(corpus: DataFrame, terms: DataFrame) -> Lookup:
    """Per text with any of the terms, its ``uses``: their ``number`` in it and ``replacement``."""
    terms, n_terms = checkpoint_and_count(terms.select("term", "replacement"))
    words = corpus.selectExpr(
        *TEXT_KEY, f"posexplode({_terms('text')}) AS (number, term)"
    )
    suspects = checkpoint_rows(
        BloomFilter.of(terms, ["term"], n_terms).admitted(words.where("term != ''"))
    )
    listed = to_columns("collect_set(struct(number, replacement)) AS uses")
    uses = (
        salted_join(suspects, terms, ["term"], "inner").groupBy(*TEXT_KEY).agg(*listed)
    )
    return Lookup.of(uses, *TEXT_KEY)


def _blank_non_term_chars(text: str) -> str:
    """SQL for the text with a space in place of each character that is not part of a term."""
    return rf"regexp_replace({text}, r'[^a-z \p{{L}}\p{{M}}\p{{N}}]', ' ')"


def _terms(text: str) -> str:
    """SQL for a text's terms in order, with an empty one between every two adjacent separators."""
    return f"split(lower({_blank_non_term_chars(text)}), ' ')"


def _expand_term_forms(terms: str, policy: SanitisationPolicy) -> str:
    """SQL for the distinct terms, their beginnings, which end in an asterisk, and categories."""
    beginnings = "array_distinct(transform(whole, term -> left(term, n) || '*'))"
    of_all_lengths = (
        f"flatten(transform({_prefix_lengths_sql(policy)}, n -> {beginnings}))"
    )
    forms = ", ".join(["whole", of_all_lengths, *_match_categories("whole", policy)])
    return let(f"concat({forms})", whole=f"array_except({terms}, array(''))")


def _match_categories(terms: str, policy: SanitisationPolicy) -> Iterator[str]:
    """Per category, SQL for an array of its form if it holds any of the terms, or an empty one."""
    for category in policy.categories:
        pattern = string_literal(rf"\A(?:{category.pattern})\z")
        form = string_literal(f"[{category.name}]")
        yield f"if(exists({terms}, member -> member RLIKE {pattern}), array({form}), array())"


def _prefix_lengths_sql(policy: SanitisationPolicy) -> str:
    return f"CAST(array({', '.join(map(str, policy.prefix_lengths))}) AS array<int>)"
