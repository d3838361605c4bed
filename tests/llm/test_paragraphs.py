"""Test paragraph deduplication against brute force, and removal of passages embedded in other text."""

from __future__ import annotations

import random
import textwrap

import pytest

from quarterdeck.llm import queries
from quarterdeck.llm.paragraphs import (
    DedupConfig,
    remove_duplicate_spans,
    find_duplicate_spans,
)
from quarterdeck.sources.tables import read_table
from tests.llm.texts import (
    to_multiset,
    replace_random_words,
    brute_force_connected_components,
    make_edge_case_rows,
    make_random_text,
)


def shingles_of(text, size=5):
    words = text.lower().split()
    return {
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    }


def are_similar(left, right):
    return 5 * len(left & right) >= 4 * len(left | right)


def test_lsh_bands_are_tuned_for_recall():
    n_bands, n_rows = DedupConfig().banding()
    assert n_rows > 1 and n_bands * n_rows <= 64
    assert 1 - (1 - 0.8**n_rows) ** n_bands >= 0.999
    with pytest.raises(ValueError, match="cannot reach"):
        DedupConfig(max_hashes=2)


def test_large_near_duplicate_clusters_match_brute_force(corpus):
    texts = [
        replace_random_words(make_random_text(n % 2, 60), n, n_edits=n % 3)
        for n in range(240)
    ]
    texts += [
        make_random_text("limit", 44),
        make_random_text("limit", 54),
        make_random_text("below", 44),
        make_random_text("below", 55),
    ]
    paragraphs_only = DedupConfig(passage_words=1_000)
    spans = find_duplicate_spans(
        corpus(enumerate(texts)), paragraphs_only, tile_words=600
    )
    canonical_ids = [
        min(group)
        for group in brute_force_connected_components(
            [*map(shingles_of, texts)], are_similar
        )
    ]
    assert (
        canonical_ids[-4:] == [240, 240, 242, 243]
        and 10 < len(set(canonical_ids)) < 120
    )
    expected = [
        (n, canonical_id)
        for n, canonical_id in enumerate(canonical_ids)
        if n != canonical_id
    ]
    assert to_multiset(
        spans.select("row_key.doc_id", "kept.row_key.doc_id")
    ) == to_multiset(expected)


def test_removes_later_duplicates_without_broadcasts(corpus, as_if_large):
    shared = make_random_text("shared", 80)
    unique = [make_random_text(n, 30) for n in range(6)]
    rows = [
        (1, f"{unique[0]}\n{shared}\nShort line"),
        (
            2,
            f"{unique[1]}\n{replace_random_words(shared, 1).upper()}\n{unique[2]}\nShort line",
        ),
        (3, f"{shared}\n\n{unique[3]}\n{unique[4]}\n{unique[3]}"),
        (4, shared),
    ]
    actual = remove_duplicate_spans(
        corpus(rows + make_edge_case_rows()), DedupConfig(passage_words=150)
    ).collect()
    expected = [
        (*rows[0], 0),
        (2, f"{unique[1]}\n{unique[2]}\nShort line", 80),
        (3, f"{unique[3]}\n{unique[4]}", 110),
        (4, "", 80),
        *((doc_id, text or "", 0) for doc_id, text in make_edge_case_rows()),
    ]
    assert to_multiset(
        (row.doc_id, row.text, row.n_removed_words) for row in actual
    ) == to_multiset(expected)


def test_detects_fifty_word_passage_at_any_offset(corpus):
    def embed_passage(n, passage):
        return f"{make_random_text(('before', n), 100 + n)} 😀{n} {passage} {n} {make_random_text(('after', n), 100)}"

    texts = [
        embed_passage(n, make_random_text(n % 40, 50 if n % 40 < 30 else 24))
        for n in range(80)
    ]
    for row in remove_duplicate_spans(corpus(enumerate(texts))).collect():
        original = texts[row.doc_id]
        assert row.n_removed_words == (50 if 40 <= row.doc_id < 70 else 0)
        assert (row.text != original) == (40 <= row.doc_id < 70)
        for start, end in reversed(row.removed):
            assert original[start:end].strip() in make_random_text(row.doc_id % 40, 50)
            original = original[:start] + original[end:]
        assert row.text == original


def test_removes_duplicate_spans_without_leftover_fragments(corpus):
    source = f"A title\n{make_random_text('body', 300)}\nThe end"
    excerpt = " ".join(source.split()[111:172])
    repeated_phrase = make_random_text("refrain", 3)
    texts = [
        source,
        source,
        f"before {excerpt} after",
        " ".join([repeated_phrase] * 18),
    ]
    actual = remove_duplicate_spans(corpus(enumerate(texts))).select(
        "doc_id", "text", "n_removed_words"
    )
    expected = [
        (0, source, 0),
        (1, "", 304),
        (2, "before after", 61),
        (3, repeated_phrase, 51),
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_deduplicates_wrapped_paragraphs_and_short_texts(corpus):
    shared = make_random_text("shared", 24)
    unique = [make_random_text(n, 60) for n in range(3)]
    note = f"{make_random_text('to', 4)}\n\n{make_random_text('note', 8)}"
    titled = f"Title\n{make_random_text('titled', 40)}"
    texts = [
        f"{unique[0]}\n{shared}",
        f"{unique[1]}\n{textwrap.fill(f'{shared} too', 40)}\n\nThe end\n{unique[2]}",
        *[note, note.upper(), titled, titled],
    ]
    expected = [texts[0], f"{unique[1]}\nThe end\n{unique[2]}", note, "", titled, ""]
    actual = remove_duplicate_spans(corpus(enumerate(texts))).select("doc_id", "text")
    assert to_multiset(actual) == to_multiset(enumerate(expected))


def test_empty_table(corpus):
    assert remove_duplicate_spans(corpus([])).isEmpty()


def test_deduplicated_passages_query_flags_duplicates(spark, tiny_data):
    texts = dict(
        read_table(spark, tiny_data, "documents").select("doc_id", "text").collect()
    )
    seen_passages, seen_phrases = set(), set()
    for row in sorted(queries.deduplicated_passages(spark, tiny_data).collect()):
        text = texts[row.doc_id]
        doc_phrases = shingles_of(text, 15)
        if shingles_of(text, 50) & seen_passages:
            assert row.has_repeats
        if (
            not doc_phrases & seen_phrases
            and len(doc_phrases) >= len(text.split()) - 14
        ):
            assert row.text == text and not row.has_repeats
        seen_passages |= shingles_of(text, 50)
        seen_phrases |= doc_phrases


def reference_removed_positions(texts, passage_words):
    """Return the word positions removed as duplicate paragraphs, and all removed word positions.

    Assumes that every line is either a single word or a whole paragraph.
    """
    paragraphs = [
        (n, len(" ".join(text.split("\n")[:index]).split()), line)
        for n, text in enumerate(texts)
        for index, line in enumerate(text.split("\n"))
        if " " in line
    ]
    groups = brute_force_connected_components(
        [shingles_of(line) for *_, line in paragraphs], are_similar
    )
    paragraph_positions = {
        (n, start + offset)
        for index, (n, start, line) in enumerate(paragraphs)
        for offset in range(len(line.split()))
        if index != min(groups[index])
    }
    seen, removed = set(), set(paragraph_positions)
    for n, words in enumerate(map(str.split, texts)):
        for start in range(len(words) - passage_words + 1):
            window = tuple(words[start : start + passage_words])
            positions = {(n, start + offset) for offset in range(passage_words)}
            if window in seen:
                removed |= positions
            elif not positions & paragraph_positions:
                seen.add(window)
    return paragraph_positions, removed


def test_removed_words_match_brute_force_over_paragraphs_and_windows(
    corpus, as_if_large
):
    rng = random.Random(8)
    paragraph_pool = [make_random_text(("stock", n), 70) for n in range(12)]

    def make_line():
        start = rng.randrange(50)
        unique = make_random_text(rng.random(), 20)
        excerpt = " ".join(
            rng.choice(paragraph_pool).split()[start : start + rng.randint(10, 20)]
        )
        near_duplicate = replace_random_words(rng.choice(paragraph_pool), unique)
        return rng.choice(
            [
                unique,
                paragraph_pool[0],
                near_duplicate,
                f"{unique} {excerpt}",
                f"{excerpt} {unique}",
            ]
        )

    texts = ["\ntitle\n".join(make_line() for _ in range(3)) for _ in range(70)]
    texts += texts[:5]
    paragraph_positions, removed = reference_removed_positions(texts, passage_words=15)
    assert len(removed) > len(paragraph_positions) + 300 > 1_000
    for row in remove_duplicate_spans(
        corpus(enumerate(texts)), DedupConfig(passage_words=15)
    ).collect():
        words = texts[row.doc_id].split()
        expected_words = [
            word for pos, word in enumerate(words) if (row.doc_id, pos) not in removed
        ]
        assert row.text.split() == expected_words and row.n_removed_words == len(
            words
        ) - len(expected_words)
        assert row.n_paragraph_words == sum(
            n == row.doc_id for n, _ in paragraph_positions
        )


def test_keeps_passage_whose_first_occurrence_is_in_a_removed_near_duplicate(corpus):
    article = make_random_text("article", 400)
    passage = make_random_text("aside", 60)
    texts = [
        article,
        f"{article} {passage}",
        *(f"{make_random_text(n, 90)} {passage}" for n in range(2)),
    ]
    actual = remove_duplicate_spans(corpus(enumerate(texts))).select("doc_id", "text")
    assert to_multiset(actual) == to_multiset(
        enumerate([article, "", texts[2], make_random_text(1, 90)])
    )
