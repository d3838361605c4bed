"""Tests for credential scanning against a plain regex reference. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re

from quarterdeck.llm import queries
from quarterdeck.llm.credentials import (
    CREDENTIAL_PATTERNS,
    find_credentials,
    redact_credentials,
)
from quarterdeck.sources.tables import read_table
from tests.llm.texts import (
    to_multiset,
    make_edge_case_rows,
    make_random_text,
    uses_python_workers,
)

KEY_ID = "AKIA" + "EXAMPLE0" * 2
SECRET_KEY = "madeUpKey/0" * 4
ASSIGNMENT_PATTERN = (
    r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
STRONG_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 8),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def reference_strong_spans(text, group=1):
    spans = [
        (*match.span(group), kind)
        for kind, (pattern, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def reference_all_spans(text, reach):
    matches = sorted(
        (match.start(rule.group), -match.end(), rank, rule)
        for rank, rule in enumerate(CREDENTIAL_PATTERNS)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    paragraph_breaks = [match.start() for match in re.finditer(r"\n *\n", text)]
    candidates = [
        (start, -negative_end, rule, sum(offset < start for offset in paragraph_breaks))
        for i, (start, negative_end, _, rule) in enumerate(matches)
        if rule.is_strong or all(earlier[1] > negative_end for earlier in matches[:i])
    ]
    for start, end, rule, scope in candidates:
        if rule.is_strong or any(
            start - reach <= other_end and other_start <= end + reach
            for other_start, other_end, other_rule, other_scope in candidates
            if other_scope == scope
            and (other_rule.role == "secret") != (rule.role == "secret")
        ):
            yield start, end, rule.kind


def test_random_texts_match_brute_force_reference(corpus):
    fragments = [
        KEY_ID,
        KEY_ID[:15],
        SECRET_KEY,
        "ab" * 16,
        "0" * 31,
        "TOKEN:'" + "c" * 40,
        "token=secret:",
    ]
    fragments += [
        "abcdefghij",
        "pwd=x1!y",
        "user=ann",
        "db://bob:pw@h.test:1",
        "\n\n",
        "😀é",
    ]
    fragments += ["filler"] * 9
    texts = [make_random_text(n, n % 40, fragments) for n in range(150)] + [
        make_random_text("dense", 3_000, fragments)
    ]
    for row in find_credentials(corpus(enumerate(texts)), reach=20).collect():
        text, spans = texts[row.doc_id], [span[:3] for span in row.spans]
        assert sorted(spans) == sorted(reference_all_spans(text, reach=20))
        assert [
            span for span in spans if span[2] in STRONG_PATTERNS
        ] == reference_strong_spans(text)


def test_weak_matches_are_redacted_only_near_a_complementary_match(corpus, as_if_large):
    unpaired_texts = [
        f"just a checksum {SECRET_KEY}",
        "user=ann host=db.test",
        "user=ann\n\npassword=abc!",
        "[first]\nuser=ann\n[second]\npassword=abc!",
        f"user=ann {'.' * 200} password=abc!",
    ]
    expected_redactions = {
        f"﻿😀 {KEY_ID} {SECRET_KEY}﻿": "﻿😀 * *﻿",
        "user=ann\npassword=abc!": "user=*\npassword=*",
        "db://bob:pw@db.test:5432/app": "db://*:*@*/app",
        f"{'ab' * 20}{KEY_ID} token = \"x{'ab' * 20}\"": '* token = "*"',
        "secret=12345678 " * 20_000: "secret=* " * 20_000,
    }
    unchanged_rows = [*enumerate(unpaired_texts, 100), *make_edge_case_rows()]
    redacted = redact_credentials(
        corpus([*enumerate(expected_redactions), *unchanged_rows]), mask="*"
    )
    assert not uses_python_workers(redacted)
    assert to_multiset(redacted) == to_multiset(
        corpus([*enumerate(expected_redactions.values()), *unchanged_rows])
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(corpus):
    rows = [(1, KEY_ID), (1, KEY_ID), (1, "clean"), (None, f" {KEY_ID}"), (None, None)]
    actual = find_credentials(corpus(rows)).select("doc_id", "spans.start")
    assert to_multiset(actual) == to_multiset(
        [(1, [0]), (1, [0]), (1, []), (None, [1]), (None, [])]
    )
    assert find_credentials(corpus([])).isEmpty()


def test_report_matches_reference_on_small_dataset(spark, small_data):
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    rows = queries.credential_spans(spark, small_data).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_strong_spans(texts[row.doc_id], group=0)
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row[1:4] == tuple(
            sum(span[2] == kind for span in spans) for kind in STRONG_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_reported_assignment_span_starts_at_key_name(spark, corpus, tmp_path):
    # In the second text, the hex match overlaps the first letter of the key name.
    texts = [f"😀 Token = '{'ab' * 16}'", f"{'0' * 31}api_key:{KEY_ID}", "secret=short"]
    corpus(enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.credential_spans(spark, str(tmp_path)).collect())
    expected = ["assign:2:43,hex:11:43", "hex:0:32,assign:31:59,access:39:59", ""]
    digests = [
        hashlib.sha256(formatted_spans.encode()).hexdigest()
        for formatted_spans in expected
    ]
    assert [row.base_sha256 for row in rows] == digests
    assert [row[1:4] for row in rows] == [(1, 0, 1), (1, 1, 1), (0, 0, 0)]
    assert rows[0].spans == expected[0]
