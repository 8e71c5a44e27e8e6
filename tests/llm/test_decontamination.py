"""Test block-max WAND against exhaustive BM25 scoring, and leak detection on synthetic data."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hoopcast.llm import decontamination
from hoopcast.llm.bm25 import BlockMaxIndex, CollectionStats, RetrievalParams
from hoopcast.llm.decontamination import drop_contaminated, find_matches, flag_documents
from hoopcast.llm.queries import benchmark_contamination, read_table
from hoopcast.runtime import create_local_df
from tests.llm import plain

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def make_reference_bm25_scorer(entries):
    """Return a function that computes a query's BM25 score, normalized by the entry's self-score."""
    doc_freq = Counter(term for entry in entries for term in set(entry))
    idf = {
        t: math.log(1 + (len(entries) + 0.5 - n) / (n + 0.5))
        for t, n in doc_freq.items()
    }
    mean_length = np.mean([len(entry) for entry in entries])

    def score(query, entry):
        norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {t: idf[t] * n * 2.2 / (n + norm) for t, n in Counter(entry).items()}
        return sum(weights[term] for term in weights if term in query) / sum(
            weights.values()
        )

    return score


def reference_matches(texts, items):
    """Score all passage-entry pairs and check n-gram overlap for those meeting the threshold."""

    def tokenize(text):
        return re.findall(r"[一-鿿]|[a-z]+", (text or "").lower())

    def split_into_entries(words):
        n = -(-len(words) // 48)
        return [
            tuple(words[i * len(words) // n : (i + 1) * len(words) // n])
            for i in range(n)
        ]

    def ngram_overlap(part, words):
        n = min(len(part), 4)
        ngrams = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
        match_starts = [i for i in range(len(part)) if tuple(part[i : i + n]) in ngrams]
        return len({i + offset for i in match_starts for offset in range(n)}) / len(
            part
        )

    parsed_items = {}
    for item_id, question, answer in items:
        tokens = tokenize(question) + tokenize(answer)
        q_len = len(tokenize(question)) if question and answer else 3 * len(tokens) // 4
        q_tokens, a_tokens = (
            (tokens[:q_len], tokens[q_len:]) if q_len >= 4 else (tokens, tokens)
        )
        parsed_items[item_id] = (
            q_tokens,
            a_tokens,
            split_into_entries(q_tokens)
            + split_into_entries(a_tokens) * (len(a_tokens) >= 16),
        )
    scorer = make_reference_bm25_scorer(
        {entry for *_, entries in parsed_items.values() for entry in entries}
    )

    for doc_id, words in enumerate(map(tokenize, texts)):
        passages = {
            i: set(words[i : i + 96]) for i in range(0, max(len(words) - 48, 1), 48)
        }
        for item_id, (q_tokens, a_tokens, entries) in parsed_items.items():
            scores = [
                (round(scorer(p, e), 9), -i)
                for i, p in passages.items()
                for e in entries
            ]
            score, neg_start = max(scores, default=(0, 0))
            if score >= 0.5:
                overlaps = ngram_overlap(q_tokens, words), ngram_overlap(
                    a_tokens, words
                )
                leaked = min(overlaps) >= 0.5 or overlaps[0] >= 0.7
                yield doc_id, item_id, -neg_start, pytest.approx(
                    score
                ), *overlaps, leaked


@pytest.mark.parametrize("threshold, block", [(0.2, 1), (0.5, 4), (0.5, 64), (1.0, 7)])
def test_wand_matches_exhaustive_scoring(threshold, block, monkeypatch):
    monkeypatch.setattr("hoopcast.llm.bm25._MAX_POSTINGS_AT_ONCE", 500)
    rng = random.Random(4)

    def sample_terms(count):
        return [int(300 ** rng.random()) for _ in range(count)]

    entries = [sample_terms(rng.randint(1, 20)) for _ in range(150)]
    queries = [
        sample_terms(40) + rng.choice(entries)[: rng.randrange(25)] for _ in range(100)
    ]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])
    scorer = make_reference_bm25_scorer(entries)
    scores = {
        (q, e): scorer(query, entry)
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    }
    expected = {
        pair: score for pair, score in scores.items() if score >= threshold - 1e-9
    }

    stats = CollectionStats(
        150, mean_length, lambda terms: np.array([doc_freq[t] for t in terms])
    )
    lengths = np.array([len(entry) for entry in entries])
    params = RetrievalParams(threshold, entries_per_block=block)
    index = BlockMaxIndex(np.concatenate(entries), lengths, stats, params)
    known, term_ids = index.known_terms(np.concatenate(queries))
    query_ids = np.repeat(np.arange(100), [len(query) for query in queries])[known]
    assert len(expected) > 50
    hits = [hit for batch in index.search(query_ids, term_ids) for hit in zip(*batch)]
    assert {(q, e): score for q, e, score in hits} == pytest.approx(expected)
    assert len(hits) == len(expected)


def test_find_matches_agrees_with_brute_force(spark):
    rng = random.Random(27)

    def random_text(count):
        return plain.generate_text(rng, count, 2_000)

    def random_cjk_text(count):
        return "".join(chr(0x4E00 + rng.randrange(900)) for _ in range(count))

    sizes = [
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 20),
        (5, 0),
        (4, 1),
        (15, 30),
        (40, 0),
        (130, 60),
        (0, 9),
    ]
    qa_pairs = [(random_text(q_len), random_text(a_len)) for q_len, a_len in sizes * 2]
    qa_pairs += [
        (random_cjk_text(44), ""),
        (random_cjk_text(2), ""),
        (qa_pairs[6][0], random_text(3)),
        ("", ""),
    ]
    items = [(n, *pair) for n, pair in enumerate(qa_pairs)]
    texts = [random_text(rng.randrange(300)) for _ in range(10)]
    for question, answer in qa_pairs:
        for quote in (
            f"{question} {answer}",
            question,
            answer,
            f"{question[9:]} {answer[:-9]}",
        ):
            texts.append(
                f"{random_text(rng.randrange(120))} 文{quote}文 {random_text(rng.randrange(60))}"
            )

    docs = plain.documents(spark, enumerate(texts))
    items_df = create_local_df(spark, items, ITEMS_SCHEMA)
    actual = find_matches(docs, items_df, question="question", answer="answer").drop(
        "text_hash"
    )
    actual = sorted(map(tuple, actual.collect()))
    assert actual == list(reference_matches(texts, items))
    leaks = {match[:2] for match in actual if match[-1]}
    assert {(10 + 4 * n, n) for n in range(len(qa_pairs) - 1)} <= leaks
    assert (10 + 4 * 6 + 1, 6) in leaks and (10 + 4 * 6 + 2, 6) not in leaks


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic documents, the items they quote, and each document's leaked item IDs."""
    rng = random.Random(5)

    def random_text(count):
        return plain.generate_text(rng, count, 10**7)

    items = [(n, random_text(24), random_text(8)) for n in range(12)]
    items += [
        (12, random_text(400), random_text(30)),
        (13, random_text(40), None),
        (14, None, None),
        (15, "xx", "yy"),
    ]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]
    edited_words = item_texts[2].split()
    edited_words[9] = "changed"
    cases = [
        *(
            (
                f"{random_text(offset)} {item_texts[0]} {random_text(offset % 3 * 70)}",
                [0],
            )
            for offset in range(0, 150, 7)
        ),
        (item_texts[1].upper().replace(" ", " — ") + "\n" + item_texts[5], [1, 5]),
        (" ".join(edited_words), [2]),
        (items[3][1], [3]),
        (f"{random_text(150_000)} {item_texts[12]}", [12]),
        (item_texts[13], [13]),
        (f"{random_text(60)} XX: yy", [15]),
        ("yy xx and yy", []),
        (f"{random_text(50)} {items[4][2]}", []),
        (" ".join(sorted(item_texts[6].split())), []),
        *((text, []) for text in (*plain.EDGE_CASE_TEXTS, random_text(900))),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    docs = plain.documents(spark, [*rows, rows[0], (0, "clean"), (None, item_texts[0])])
    expected_leaks = [
        (0, []),
        (0, [0]),
        *((n, ids) for n, (_, ids) in enumerate(cases)),
    ]
    return (
        docs,
        create_local_df(
            spark, [*items, items[0], (None, random_text(9), None)], ITEMS_SCHEMA
        ),
        expected_leaks,
    )


def test_detects_injected_leaks_without_false_positives(planted):
    docs, items, expected_leaks = planted
    matches = find_matches(docs, items, question="question", answer="answer")
    flags = sorted(flag_documents(docs, matches).collect())
    assert [row[:3] for row in flags] == [
        (n, bool(ids), ids) for n, ids in expected_leaks
    ]

    by_item = {row.item_id: row for row in matches.collect()}
    assert (by_item[2].question_overlap, by_item[2].answer_overlap) == (23 / 24, 1)
    assert (by_item[3].question_overlap, by_item[3].answer_overlap) == (1, 0)
    assert by_item[6].score == pytest.approx(1) and not by_item[6].leaked

    clean_df = drop_contaminated(docs, matches)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        n for n, ids in expected_leaks if not ids
    ]


def test_sharded_index_matches_unsharded_index_in_a_single_scan(planted, monkeypatch):
    docs, items, _ = planted

    def collect_matches(**options):
        matches = find_matches(
            docs, items, question="question", answer="answer", **options
        )
        return sorted(
            matches.selectExpr(
                "doc_id", "item_id", "round(score, 9)", "leaked"
            ).collect()
        )

    expected = collect_matches()
    scans = []
    original_scan = decontamination.keyed_texts
    monkeypatch.setattr(
        decontamination, "keyed_texts", lambda df: scans.append(df) or original_scan(df)
    )
    assert collect_matches(max_index_words=420) == expected and len(scans) == 1


def test_empty_benchmark_returns_no_matches(spark, planted):
    docs = planted[0]
    assert find_matches(
        docs, create_local_df(spark, [], "item_id bigint, text string")
    ).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, league_dir):
    items = read_table(spark, league_dir, "benchmark").collect()
    docs = read_table(spark, league_dir, "documents").collect()
    expected_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    flagged = benchmark_contamination(spark, league_dir).where("contaminated").collect()
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
