"""Test quality metrics against a Python reference, plus rule ordering and short-circuiting."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from quarterdeck.llm import queries
from quarterdeck.llm.quality import RULES, apply_rules, drop_low_quality, profile_rules
from quarterdeck.sources.tables import read_table
from tests.llm.texts import (
    to_multiset,
    make_edge_case_rows,
    make_random_text,
    uses_python_workers,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_on_repetitive_and_edge_case_rows(corpus):
    rows = [
        (n, make_random_text(n, n, ["a", "B", "#", "\n", "\n", "\r"]))
        for n in range(80)
    ] + make_edge_case_rows()
    rows += [(100, "a a a"), (101, "a a a a"), (102, "word " * 100_000)]
    actual = apply_rules(corpus(rows), {}, queries.BASE_MEASURES)
    assert to_multiset(actual) == to_multiset(
        (doc_id, *reference_metrics(text), None, True) for doc_id, text in rows
    )


def test_each_rule_rejects_matching_text(corpus):
    texts = {
        None: make_random_text(0, 50),
        "too_short": make_random_text(1, 49),
        "repeated_words": f"{make_random_text(2, 30)} {make_random_text(2, 30)}",
        "repeated_lines": make_random_text(3, 60) + "\nmenu" * 3,
        "odd_word_length": make_random_text(4, 200, "abcdefghijklmnopqrstuvwxyz"),
        "many_symbols": make_random_text(5, 60).replace(" ", " #"),
        "mostly_capitals": make_random_text(6, 60).upper(),
        "many_digits": " ".join(str(1_000 + n) for n in range(60)),
        "lines_trail_off": f"{make_random_text(7, 30)}...\n{make_random_text(8, 30)}",
        "placeholder": f"{make_random_text(9, 60)} Lorem ipsum",
    }
    assert set(texts) == {None, *RULES}
    documents = corpus(enumerate(texts.values()))
    results = apply_rules(documents)
    assert not uses_python_workers(results)
    assert to_multiset(results) == to_multiset(
        (n, rule, rule is None) for n, rule in enumerate(texts)
    )
    assert to_multiset(drop_low_quality(documents)) == to_multiset(
        documents.filter("doc_id = 0")
    )


def test_rules_are_ordered_by_rejections_per_unit_cost(corpus):
    def slow_rule(metric):
        numbers = F.sequence(metric("n_words"), F.lit(20_000))
        return (
            F.array_max(F.transform(numbers, lambda n: F.sha2(n.cast("string"), 512)))
            != ""
        )

    rules = {
        "idle": lambda metric: metric("n_words") < 0,
        "slow": slow_rule,
        "quick": lambda metric: metric("n_words") < 160,
    }
    profiles = profile_rules(
        corpus((n, make_random_text(n, n)) for n in range(200)), rules
    )
    assert [profile.name for profile in profiles] == ["quick", "slow", "idle"]
    assert [profile.selectivity for profile in profiles] == [0.8, 1.0, 0.0]


def test_rules_short_circuit_after_first_rejection(corpus):
    def raise_if_evaluated(metric):
        return F.when(F.col("text") == "trap", F.raise_error("reached")).otherwise(
            False
        )

    rules = {"trap": raise_if_evaluated, "too_short": RULES["too_short"]}
    results = apply_rules(corpus([(1, "trap")]), rules, order=["too_short", "trap"])
    assert results.first().rejected_by == "too_short"


def test_empty_table(corpus):
    assert apply_rules(corpus([]), reported=["n_words"]).isEmpty()


def test_quality_verdicts_query_matches_reference_and_labels(spark, small_data):
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    quality_labels = dict(
        read_table(spark, small_data, "labels").select("doc_id", "quality").collect()
    )
    rows = queries.quality_verdicts(spark, small_data).collect()
    expected = to_multiset(
        (doc_id, *reference_metrics(text)) for doc_id, text in texts.items()
    )
    assert to_multiset(row[:6] for row in rows) == expected
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labeled_rows = [
        row for row in rows if row.doc_id in quality_labels and row.n_words >= 50
    ]
    matches_label = [row.kept == quality_labels[row.doc_id] for row in labeled_rows]
    assert sum(matches_label) > 0.93 * len(matches_label)
