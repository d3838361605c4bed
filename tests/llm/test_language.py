"""Test language identification: held-out accuracy, calibration, rejection and edge cases."""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterdeck.llm import queries
from quarterdeck.llm.language import (
    drop_unidentified_languages,
    fit_language_model,
    identify_languages,
)
from quarterdeck.sources.tables import read_table
from tests.llm.texts import to_multiset, make_edge_case_rows, make_random_text


@pytest.fixture(scope="module")
def documents(spark, small_data):
    return read_table(spark, small_data, "documents")


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(documents.filter("doc_id < 700"))


@pytest.fixture(scope="module")
def unseen(documents):
    return documents.filter("doc_id >= 700").collect()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, small_data, tmp_path
):
    documents = read_table(spark, small_data, "documents")
    predictions = queries.language_predictions(spark, small_data).collect()
    labels = dict(documents.select("doc_id", "lang").collect())
    held_out = {row.doc_id: row.lang_pred for row in predictions if row.held_out}
    assert np.mean([labels[doc_id] == lang for doc_id, lang in held_out.items()]) > 0.98
    assert np.mean([row.rejected for row in predictions]) < 0.005

    masked_lang = F.when(~F.col("doc_id").isin(*held_out), F.col("lang"))
    documents.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_multiset(
        queries.language_predictions(spark, str(tmp_path))
    ) == to_multiset(predictions)


def test_short_text_scores_are_calibrated(model, unseen, corpus):
    snippets = [(row.lang, word) for row in unseen for word in row.text.split()[:8]]
    rows = identify_languages(
        corpus(enumerate(word for _, word in snippets)), model
    ).collect()
    is_correct = np.array([row.lang_pred == snippets[row.doc_id][0] for row in rows])
    scores = np.array([row.score for row in rows])
    rejected = np.array([row.rejected for row in rows])
    assert abs(scores.mean() - is_correct.mean()) < 0.05
    assert is_correct[~rejected].mean() > 0.85 > 0.6 > is_correct[rejected].mean()


def reference_probabilities(model, text):
    """Return softmax probabilities from the mean embedding of space-padded words' character 2- to 4-grams."""
    buckets = []
    for word in re.findall(r"[a-z\x80-\U0010ffff]+", text.lower()):
        for start in range(len(word) + 1):
            ngram_hash = 0
            for length, char in enumerate(f" {word} "[start : start + 4], 1):
                ngram_hash = (ngram_hash + ord(char)) * 0x9E3779B1 % 2**32
                ngram_hash ^= ngram_hash >> 15
                buckets += [ngram_hash % len(model.embeddings)] * (length > 1)
    exp_logits = np.exp(
        model.embeddings[buckets].mean(axis=0, dtype=float) @ model.weights
    )
    return exp_logits / exp_logits.sum()


def test_scores_match_subword_reference(model, unseen, corpus):
    texts = [row.text[:n_chars] for row in unseen[:30] for n_chars in (4, 12, None)]
    for row in (
        identify_languages(corpus(enumerate(texts)), model)
        .filter("score > 0")
        .collect()
    ):
        probabilities = reference_probabilities(model, texts[row.doc_id])
        assert row.lang_pred == model.languages[probabilities.argmax()]
        assert row.score == pytest.approx(probabilities.max(), abs=1e-4)


def test_ties_are_broken_alphabetically(model, corpus):
    uniform_model = replace(model, weights=np.zeros_like(model.weights))
    expected = (min(model.languages), 1 / len(model.languages), True)
    assert (
        identify_languages(corpus([(1, "word")]), uniform_model).first()[1:] == expected
    )


def test_training_is_not_limited_to_the_start_of_long_texts(table, corpus):
    vocabularies = {"aa": ["abab", "baba"], "zz": ["zyzy", "yzyz"]}
    languages = enumerate([*vocabularies] * 9)
    rows = [
        (
            f"{make_random_text(n, 200)} {make_random_text(n, 900, vocabularies[lang])}",
            lang,
        )
        for n, lang in languages
    ]
    model = fit_language_model(table(rows, "text string, lang string"))
    actual = identify_languages(corpus([(1, "abab"), (2, "zyzy")]), model).filter(
        "score > 0.9"
    )
    assert to_multiset(actual.select("doc_id", "lang_pred")) == to_multiset(
        [(1, "aa"), (2, "zz")]
    )


def test_prediction_uses_the_full_text(model, unseen, corpus):
    first = unseen[0]
    other = next(
        row for row in unseen if row.lang != first.lang and len(row.text) > 500
    )
    text = first.text + f" {other.text}" * 100
    assert (
        identify_languages(corpus([(1, text)]), model).first().lang_pred == other.lang
    )


def test_edge_case_rows_and_unknown_scripts(model, unseen, corpus):
    rows = [(1, "12 + 34 = ?! 😀"), (2, "Совсем другой язык, которого модель не знает")]
    documents = corpus([*rows, *make_edge_case_rows(), (3, unseen[0].text)])
    predictions = identify_languages(documents, model).collect()
    assert to_multiset(row[:1] for row in predictions) == to_multiset(
        documents.select("doc_id")
    )
    by_id = {row.doc_id: row[1:] for row in predictions}
    assert (
        by_id[1] == by_id[9_000] == by_id[9_001] == by_id[9_002] == ("und", 0.0, True)
    )
    assert by_id[2][0] in model.languages and by_id[2][2]

    filtered = drop_unidentified_languages(documents, model)
    assert filtered.columns == documents.columns and to_multiset(
        filtered
    ) < to_multiset(documents)
    assert to_multiset(filtered.select("doc_id")) == to_multiset(
        row[:1] for row in predictions if not row.rejected
    )


def test_unusable_training_data_and_empty_input(table, corpus, model):
    training_df = table(
        [(None, "en"), ("words", None), ("123", "en")], "text string, lang string"
    )
    empty_model = fit_language_model(training_df)
    assert identify_languages(corpus([(1, "words")]), empty_model).first()[1:] == (
        "und",
        0.0,
        False,
    )
    assert identify_languages(corpus([]), model).isEmpty()
