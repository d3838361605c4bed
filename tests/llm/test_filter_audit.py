"""Test the packed counters against applying the filters sequentially in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from quarterdeck.llm import queries
from quarterdeck.llm.filter_audit import (
    PackedCounters,
    audit_filters,
    audit_text_filters,
)
from quarterdeck.llm.statements import FILTER_INTERACTIONS_SQL
from tests.comparing import assert_matches_sql
from tests.llm.texts import VOCABULARY, to_multiset, make_edge_case_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def reference_failures(doc_id, text, rows):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier_texts = [
        other or "" for n, other in rows if None not in (n, doc_id) and n < doc_id
    ]
    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": text in earlier_texts,
    }
    return {name for name in fails if fails[name]}


def reference_audit(part, documents, filter_names, n_losses, separator=""):
    """Return the expected report rows for one group of (failed filters, *losses) documents."""
    steps, removals = [], Counter()
    for order in permutations(filter_names):
        remaining = documents
        for step, name in enumerate(order, 1):
            removed = [document for document in remaining if name in document[0]]
            remaining = [document for document in remaining if name not in document[0]]
            failing = [failed for failed, *_ in documents if name in failed]
            counts = (
                len(remaining),
                len(removed),
                len(failing) - len(removed),
                failing.count({name}),
            )
            losses = [
                sum(document[1 + n] for document in removed) for n in range(n_losses)
            ]
            steps.append((name, (part, separator.join(order), step, *counts, *losses)))
            removals[name] += len(removed)
    return [(*row, removals[name]) for name, row in steps]


def test_audit_handles_boundary_values_edge_cases_and_many_duplicates(
    corpus, table, as_if_large
):
    texts = [
        " ".join(VOCABULARY[:199]),
        "\x0b".join(VOCABULARY[:200]),
        "\xa0".join(VOCABULARY[:200]),
        " ".join(VOCABULARY[:100] * 2),
        " ".join(VOCABULARY[:100] * 2 + VOCABULARY[:1]),
        " ".join(VOCABULARY[:100] * 2 + [VOCABULARY[0].title()]),
        "ABC" + "😀" * 97,
        "ABCÉ" + "😀" * 95,
        " ".join([*VOCABULARY, "|"]),
        *["SPAM $ " * 150] * 30,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    labels = [(0, 1, 0), (0, 1, None), (4, 1, 1), (9, None, 1), (12, 0, 1)]
    labels += [(None, 1, 1), (77, 1, 1)]
    lang = F.get(F.lit(["en", "", None]), F.pmod("doc_id", F.lit(3)).cast("int"))
    actual = audit_text_filters(
        corpus(rows).withColumn("lang", lang), table(labels, LABELS_SCHEMA)
    )

    expected = []
    for part in ("en", ""):
        part_rows = [
            row
            for row in rows
            if (row[0] is not None and row[0] % 3 == 0) == (part == "en")
        ]
        annotated = [
            (reference_failures(n, text, rows), n in (0, 4), n in (4, 9, 12))
            for n, text in part_rows
        ]
        expected += reference_audit(part, annotated, "ABCDE", n_losses=2)
    assert to_multiset(actual) == to_multiset(expected) and len(expected) == 2 * 600


def test_custom_filters_with_conflicting_column_names(table):
    numbers = [*range(1, 40), None]
    df = table([(n, "extra") for n in numbers], "mask int, part string")
    divisors = {"even": 2, "triple": 3, "fifth": 5}
    filters = {name: F.col("mask") % divisor == 0 for name, divisor in divisors.items()}
    failures = [
        ({name for name, d in divisors.items() if n and n % d == 0},) for n in numbers
    ]
    actual = audit_filters(df, filters, F.lit(7), separator=">")
    assert to_multiset(actual) == to_multiset(
        reference_audit("7", failures, divisors, 0, ">")
    )


def test_max_counts_do_not_overflow_into_adjacent_fields():
    counters = PackedCounters(5)
    max_count = (2**63 - 1) // 120
    unit = counters.add_up([0b00100], [1])
    scaled = counters.add_up([0b00100] * 2, [max_count - 1, 1])
    assert unit["shapley"].max() == 120
    assert all(
        scaled[name].tolist() == [max_count * n for n in unit[name].tolist()]
        for name in unit
    )
    with pytest.raises(OverflowError):
        counters.add_up([0b00100], [max_count + 1])


def test_empty_tables(corpus, table):
    assert audit_text_filters(
        corpus([]), table([], LABELS_SCHEMA), part="label"
    ).isEmpty()


def test_filter_interactions_query_matches_sql(spark, small_data):
    actual = queries.filter_interactions(spark, small_data)
    assert_matches_sql(actual, FILTER_INTERACTIONS_SQL, small_data)
