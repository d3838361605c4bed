"""Test the string kernel against a reference implementation, and toxicity scores on held-out texts."""

from __future__ import annotations

import itertools
import math
import re
import string
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from quarterdeck.llm import queries
from quarterdeck.llm.corpus import sample_balanced_examples
from quarterdeck.llm.sentences import (
    MAX_SENTENCE_WORDS,
    MAX_WORD_BYTES,
    SentenceBatch,
    ObfuscatedInsultMatcher,
)
from quarterdeck.llm.string_kernel import MAX_SKIPPED, SubsequenceKernel
from quarterdeck.llm.toxicity import (
    KernelSettings,
    fit_from_document_labels,
    fit_toxicity_model,
    score_toxicity,
)
from quarterdeck.sources.tables import read_table
from tests.llm.texts import to_multiset, make_edge_case_rows, make_random_text

# These insults and their obfuscated variants below are synthetic test data.
INSULTS = ("idiot", "worthless", "stupid", "pathetic")
LABELLED_SCHEMA = "text string, toxic int"


def reference_kernel(left, right, decay):
    @cache
    def features(word):
        padded, weights = f" {word} ", Counter()
        for indices in itertools.combinations(range(len(padded)), 3):
            if (skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += decay**skipped
        return weights

    def dot(word_a, word_b):
        return sum(
            weight * features(word_b)[trigram]
            for trigram, weight in features(word_a).items()
        )

    return dot(left, right) / (dot(left, left) * dot(right, right)) ** 0.5


def test_kernel_and_nystroem_features_match_reference():
    landmarks = ["idiot", "banana", "a", "été", "идиот"]
    words = ["idxiot", "ananas", "a", "ét", "идот"]
    kernel = SubsequenceKernel(pa.array(landmarks), decay=0.7, degree=2)
    expected = [
        [reference_kernel(word, landmark, 0.7) ** 2 for landmark in landmarks]
        for word in words
    ]
    assert np.allclose(kernel(pa.array(words)), expected, atol=1e-6)
    features = [
        kernel(pa.array(inputs)) @ kernel.nystroem_map()
        for inputs in (words, landmarks)
    ]
    assert np.allclose(features[0] @ features[1].T, expected, atol=1e-5)


def test_sentence_batch_splits_texts_into_sentences_and_words():
    batch = SentenceBatch.of(
        pa.array(["You i.d.i.o.t! No, no NO.\nS c u m bag x", "", "y zz"])
    )
    words = batch.vocabulary.take(batch.word).to_pylist()
    assert batch.text.tolist() == [0, 0, 0, 2]
    assert list(zip(batch.sentence.tolist(), words)) == [
        *[(0, "you"), (0, "idiot"), (1, "no"), (2, "scum"), (2, "bag"), (2, "x")],
        *[(3, "y"), (3, "zz")],
    ]


@pytest.fixture(scope="module")
def model(table):
    clean = [(f"{make_random_text(n, 10)}.", 0) for n in range(300)]
    toxic = [
        (f"{make_random_text(-n, 5)} {INSULTS[n % 4]} {make_random_text(n / 2, 5)}.", 1)
        for n in range(1, 200)
    ]
    invalid = [(None, 1), ("", 1), ("words", None)]
    return fit_toxicity_model(table(clean + toxic + invalid, LABELLED_SCHEMA))


def test_flags_obfuscated_insults_but_not_clean_texts(model, corpus):
    obfuscations = ["IDIOT", "i.d.i.o.t", "s t u p i d", "w-orth_less"]
    obfuscations += ["worthhless", "pathextic", "stuupid"]
    toxic = [
        f"{make_random_text(word, 6)} {word} {make_random_text([word], 4)}."
        for word in obfuscations
    ]
    toxic.append(f"{make_random_text('far', 50_000)}. Worthless stupid idiot.")
    clean = [make_random_text(("clean", n), 5 * n) for n in range(1, 60)]
    scores = dict(score_toxicity(corpus(enumerate(toxic + clean)), model).collect())
    assert [scores[n] >= 0.3 for n in sorted(scores)] == [True] * len(toxic) + [
        False
    ] * len(clean)


def reference_score(model, text):
    """Compute the expected score, assuming lowercase text with short words of at least two letters."""
    settings = KernelSettings()
    landmarks = model.kernel.landmarks.to_pylist()

    @cache
    def word_margin(word):
        row = [
            reference_kernel(word, landmark, settings.decay) ** settings.degree
            for landmark in landmarks
        ]
        return np.dot(row, model.weights)

    def matches_insult(candidate, insult):
        return len(candidate) - len(insult) <= 1 and re.search(
            ".?".join(insult), candidate
        )

    words = text.replace(".", "").split()
    margins = []
    offset = 0
    token_sets = [
        {
            word,
            *(
                insult
                for insult in INSULTS
                for n in range(1, 6)
                if matches_insult("".join(rest[:n]), insult)
            ),
        }
        for word, rest in ((word, words[i:]) for i, word in enumerate(words))
    ]
    for n_words in (len(sentence.split()) for sentence in text.split(". ")):
        sentence_tokens = token_sets[offset : offset + n_words]
        offset = offset + n_words
        step = MAX_SENTENCE_WORDS // 2
        for start in range(0, max(n_words - step, 1), step):
            window = set().union(*sentence_tokens[start : start + MAX_SENTENCE_WORDS])
            margins.append(model.bias + sum(map(word_margin, window)))
    scaled_hinge_sum = sum(max(margin + 0.5, 0) for margin in margins) / max(
        len(margins) / 12, 1
    )
    pooled = np.clip(max(margins), -4, 4) / 2 + math.log1p(scaled_hinge_sum)
    return 1 / (1 + math.exp(-np.dot([pooled, 1], model.pooling)))


def test_scores_match_word_by_word_reference(model, corpus):
    phrases = [
        "",
        "idiot",
        "stu pid",
        "pat. hetxic",
        "worthess",
        "idiots stupid idiot",
        "stxupxid",
    ]
    texts = [
        f"{make_random_text(phrase, 2 * len(phrase) + 1)} {phrase} {make_random_text(1, 9)}. {make_random_text(2, 3)}"
        for phrase in phrases
    ]
    scores = dict(score_toxicity(corpus(enumerate(texts)), model).collect())
    expected = {n: reference_score(model, text) for n, text in enumerate(texts)}
    assert scores == pytest.approx(expected, abs=1e-4)


def test_detects_insults_across_sentence_and_word_chunk_boundaries(model, corpus):
    texts = [
        f"{make_random_text(n, n)} worth less {make_random_text(-n, 30)}"
        for n in range(2 * MAX_SENTENCE_WORDS)
    ]
    texts += [
        f"{'k' * n}worthless{'é' * MAX_WORD_BYTES}" for n in range(MAX_WORD_BYTES + 1)
    ]
    assert (
        score_toxicity(corpus(enumerate(texts)), model).where("score < 0.3").isEmpty()
    )


def test_matcher_ignores_benign_words_and_cross_text_matches():
    matcher = ObfuscatedInsultMatcher(
        ["loser", "trash"], ["closer"], string.ascii_lowercase
    )
    batch = SentenceBatch.of(pa.array(["closer", "tra", "sh", "lo xser"]), matcher)
    assert batch.vocabulary.to_pylist() == [
        "closer",
        "tra",
        "sh",
        "lo",
        "xser",
        "loser",
    ]
    assert batch.sentence.tolist() == [0, 1, 2, 3, 3, 3]


def test_learns_insult_at_end_of_long_texts(table, corpus):
    def make_text(n):
        sentences = [make_random_text((n, i), 10) for i in range(100)]
        return ". ".join(sentences) + " idiot" * (n % 2)

    model = fit_toxicity_model(
        table([(make_text(n), n % 2) for n in range(60)], LABELLED_SCHEMA)
    )
    scores = score_toxicity(
        corpus((n, make_text(n)) for n in range(60, 80)), model
    ).collect()
    assert {row.doc_id for row in scores if row.score >= 0.3} == set(range(61, 80, 2))


@pytest.mark.parametrize(("max_rows", "max_bytes"), [(20, 10**6), (1_000, 100_000)])
def test_sample_respects_row_and_byte_limits_without_truncating(
    max_rows, max_bytes, table
):
    rows = [(make_random_text(n, 500 + 5 * n), n % 2) for n in range(80)]
    sample = sample_balanced_examples(
        table(rows, "text string, label int"), max_rows, max_bytes
    )
    texts, labels = sample.to_pydict().values()
    assert set(zip(texts, labels)) <= set(rows) and set(labels) == {0, 1}
    assert 10 <= len(texts) <= max_rows and sum(map(len, texts)) <= max_bytes


def test_scoring_handles_edge_cases_and_empty_input(model, corpus):
    rows = score_toxicity(corpus(make_edge_case_rows()), model).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score < 0.3 for row in rows)
    assert [row.score for row in rows if row.doc_id in (9_000, 9_001, 9_002)] == [
        0,
        0,
        0,
    ]
    assert score_toxicity(corpus([]), model).isEmpty()


@pytest.mark.parametrize("labelled", [[], [("only clean words", 0)]])
def test_score_is_constant_when_training_data_lacks_a_class(labelled, table, corpus):
    model = fit_toxicity_model(table(labelled, LABELLED_SCHEMA))
    rows = score_toxicity(corpus([(1, "idiot"), (2, "b")]), model).collect()
    (score,) = {row.score for row in rows}
    assert score < 0.3


def test_held_out_accuracy_on_medium_dataset(spark, medium_data):
    labels = read_table(spark, medium_data, "labels")
    held_out = queries.toxicity_scores(spark, medium_data).where("held_out")
    scored_pdf = held_out.join(labels, "doc_id").toPandas()
    toxic = scored_pdf[scored_pdf.toxic == 1]
    clean = scored_pdf[scored_pdf.toxic == 0]
    assert np.mean(toxic.score.to_numpy()[:, None] > clean.score.to_numpy()) > 0.93
    assert toxic.predicted.mean() > 0.85 and clean.predicted.mean() < 0.03


def test_fitted_model_detects_insults_with_inserted_space_or_letter(
    spark, corpus, medium_data
):
    documents, labels = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    model = fit_from_document_labels(documents, labels)
    clean = (
        documents.join(labels.where("toxic = 0"), "doc_id").orderBy("doc_id").take(200)
    )
    for inserted_char in ("x", "e", " "):
        obfuscations = [
            insult[:n] + inserted_char + insult[n:]
            for insult in INSULTS
            for n in range(1, len(insult))
        ]
        texts = [
            f"{row.text} {obfuscation}"
            for row, obfuscation in zip(clean, obfuscations * 8)
        ]
        flagged_df = score_toxicity(corpus(enumerate(texts)), model).where(
            "score >= 0.3"
        )
        assert flagged_df.count() >= 0.9 * len(texts)
