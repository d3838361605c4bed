"""Test the positional index and contamination report against brute-force references."""

from __future__ import annotations

import hashlib
import re

from quarterdeck.llm import queries
from quarterdeck.llm.decontamination import measure_contamination, drop_contaminated
from quarterdeck.llm.positional_index import PositionalIndex
from quarterdeck.sources.tables import read_table
from tests.llm.texts import to_multiset, make_edge_case_rows, make_random_text

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_report(documents, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in documents:
        words = tokenize_words(text)
        covered = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    covered.update(range(start, start + size))
                    matched_ids.update(str(match_id) for match_id in item_ids - {None})
        yield doc_id, len(words), len(covered), sorted(matched_ids), bool(
            covered
        ) and 20 * len(covered) >= len(words)


def reference_matches(documents, phrases, slop):
    for doc_id, text in documents:
        words = text.split()
        for phrase in {tuple(phrase) for phrase in phrases if phrase}:
            for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
                window = iter(
                    enumerate(words[start : start + len(phrase) + slop], start + 1)
                )
                ends = [
                    next((end for end, word in window if word == term), None)
                    for term in phrase
                ]
                if None not in ends:
                    yield doc_id, " ".join(phrase), start, ends[-1]


def assert_search_matches_reference(corpus, table, path, slop):
    documents = [(n, make_random_text(n, n % 40, "abcd")) for n in range(60)]
    phrases = [make_random_text(-n, 1 + n % 6, "abcd").split() for n in range(30)] + [
        ["a", "z"],
        [],
        None,
    ]
    PositionalIndex.build(corpus(documents), path, segment_bytes=300)
    index = PositionalIndex.open(corpus([]).sparkSession, path)
    phrases_df = table([(phrase,) for phrase in phrases], "words array<string>")
    actual = index.search(phrases_df, slop, phrases_per_block=10)
    expected = to_multiset(reference_matches(documents, phrases, slop))
    assert (
        to_multiset(actual.select("row_key.doc_id", "phrase", "start", "end"))
        == expected
    )


def test_phrase_search_finds_every_occurrence(corpus, table, tmp_path):
    assert_search_matches_reference(corpus, table, str(tmp_path / "index"), slop=0)


def test_proximity_search_finds_every_occurrence_without_broadcasts(
    corpus, table, tmp_path, as_if_large
):
    assert_search_matches_reference(corpus, table, str(tmp_path / "index"), slop=2)


def test_report_matches_reference_on_contaminated_and_edge_case_rows(corpus, table):
    question = make_random_text("question", 30)
    long_text = make_edge_case_rows()[-1][1]
    ngram = " ".join(question.split()[:13])
    items = [
        (10, question),
        (9, question),
        (9, question),
        (3, "Tiny item!"),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (None, "İstanbul 😀"),
        (6, long_text[-200:]),
        (7, make_random_text("twice", 20)),
    ]
    documents = make_edge_case_rows() + [
        (1, f"{make_random_text(1, 247)} {ngram.upper().replace(' ', ', ')}"),
        (2, f"{make_random_text(2, 248)} {ngram}"),
        (3, ngram.rsplit(" ", 1)[0]),
        (4, f"{ngram.rsplit(' ', 1)[1]} tiny-ITEM {question} {question}"),
    ]
    report = measure_contamination(
        PositionalIndex.build(corpus(documents)), table(items, ITEMS_SCHEMA)
    )
    expected = list(reference_report(documents, items))
    assert to_multiset(report.drop("row_key")) == to_multiset(expected)
    assert {row[0] for row in expected if row[4]} == {1, 4, 9_003, 9_004}


def test_empty_tables(corpus, table):
    documents = corpus([(1, "some words"), (None, None)])
    assert to_multiset(
        drop_contaminated(documents, table([], ITEMS_SCHEMA))
    ) == to_multiset(documents)
    assert drop_contaminated(
        corpus([]), table([(1, "some words")], ITEMS_SCHEMA)
    ).isEmpty()


def test_benchmark_contamination_query_matches_reference(spark, small_data):
    documents = (
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    items = read_table(spark, small_data, "benchmark").collect()
    expected = [
        (
            *counts,
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, matched_ids, is_contaminated in reference_report(documents, items)
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        queries.benchmark_contamination(spark, small_data)
    ) == to_multiset(expected)
