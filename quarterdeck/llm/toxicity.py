"""Score toxicity with a sentence-level support vector machine and a subsequence string kernel.

The kernel between two sentences is the sum of ``SubsequenceKernel`` over their distinct words. The
Nyström method approximates it with features from a few hundred landmark words, making the SVM
linear. A sentence's margin is therefore a sum over its words, and each executor evaluates the
kernel once per distinct word. Logistic regression maps a document's pooled margins to a score.

Short subsequences cannot distinguish an insult with an inserted letter from a benign word that
lacks one of its letters. So when a complete insult is a subsequence of a run of letters, within a
word or across separators, ``ObfuscatedInsultMatcher`` adds it to the sentence before the kernel is
applied.
"""

from __future__ import annotations

import itertools
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.batches import (
    WordCache,
    chunk_by_size,
    distinct_pairs,
    hash_subwords,
    lookup_word_ids,
    run_start_mask,
    split_text_batches,
)
from quarterdeck.llm.corpus import (
    select_id_and_text,
    cache_per_worker,
    sample_balanced_examples,
)
from quarterdeck.llm.sentences import SentenceBatch, ObfuscatedInsultMatcher
from quarterdeck.llm.string_kernel import SubsequenceKernel
from quarterdeck.operators.skew import is_sampled, lookup_join
from quarterdeck.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_SENTENCES_PER_PAGE = 12
_SENTENCES_PER_STEP = 8_192
_STEM_LENGTHS = range(4, 9)
_STEM_BUCKETS = 2**22
_RELABEL_ITERATIONS = 2
_CALIBRATION_FOLDS = 3
_ALPHABET_SIZE = 128

# Assumed rate of an insult in clean texts, relative to an ordinary word.
_BENIGN_USE_RATE = 0.2

# The prior number of insults, the evidence a stem accumulates by chance, and the log-odds
# thresholds for using a word as a candidate-insult landmark and for matching its obfuscated forms.
_EXPECTED_INSULTS = 8
_CHANCE_EVIDENCE = 6
_SUSPECT_LOG_ODDS = -2
_INSULT_LOG_ODDS = 2


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters: landmark count, kernel decay and degree, and SVM margin violation cost."""

    n_landmarks: int = 320
    decay: float = 0.9
    degree: int = 2
    cost: float = 1.0

    def kernel(self, landmarks: pa.Array) -> SubsequenceKernel:
        """Build the subsequence kernel for the given landmark words."""
        return SubsequenceKernel(landmarks, self.decay, self.degree)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _pool_margins(
    sentences: SentenceBatch, margins: np.ndarray, n_texts: int
) -> np.ndarray:
    """Pool each text's sentence margins into one feature, plus an intercept column.

    The feature combines the maximum margin with the per-page sum of margin excess over -0.5.
    """
    max_margin = np.clip(sentences.highest(margins, n_texts), -4, 4)
    excess_margin = np.bincount(sentences.text, np.maximum(margins + 0.5, 0), n_texts)
    n_pages = np.maximum(
        np.bincount(sentences.text, minlength=n_texts) / _SENTENCES_PER_PAGE, 1
    )
    return np.stack(
        [max_margin / 2 + np.log1p(excess_margin / n_pages), np.ones(n_texts)], axis=1
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM's per-landmark ``weights`` and ``bias``, with logistic ``pooling`` weights."""

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float
    pooling: np.ndarray
    unmasker: ObfuscatedInsultMatcher | None = None

    def word_margins(self, words: pa.Array) -> pa.Array:
        """Return each word's contribution to its sentence's margin."""
        return pa.array(self.kernel.weighted(words, self.weights))

    def score(self, texts: pa.Array, margin_cache: WordCache) -> np.ndarray:
        """Return the probability that each text is toxic."""
        sentences = SentenceBatch.of(texts, self.unmasker)
        margins = (
            sentences.sums(margin_cache(sentences.vocabulary).to_numpy()) + self.bias
        )
        log_odds = (_pool_margins(sentences, margins, len(texts)) * self.pooling).sum(
            axis=1
        )
        return _sigmoid(log_odds) * (
            np.bincount(sentences.text, minlength=len(texts)) > 0
        )


def _estimate_insult_log_odds(
    sentences: SentenceBatch, toxic: np.ndarray
) -> np.ndarray:
    """Estimate the log odds that each word is an insult from the labels of texts containing it.

    Evidence for a rare word is pooled with that of other words sharing a stem.
    """
    words = sentences.vocabulary
    text_ids, word_ids = distinct_pairs(
        sentences.text[sentences.sentence], sentences.word
    )
    base_toxic_rate = toxic[text_ids].mean()
    insult_toxic_rate = 1 - (1 - base_toxic_rate) * _BENIGN_USE_RATE
    likelihood_ratios = np.where(
        toxic, insult_toxic_rate / base_toxic_rate, _BENIGN_USE_RATE
    )
    word_evidence = np.bincount(
        word_ids, np.log(likelihood_ratios)[text_ids], len(words)
    )
    stem_evidence = word_evidence.copy()
    for stem_word_ids, buckets in hash_subwords(words, _STEM_LENGTHS, _STEM_BUCKETS):
        stem_word_ids, buckets = distinct_pairs(stem_word_ids, buckets)
        np.maximum.at(
            stem_evidence,
            stem_word_ids,
            np.bincount(buckets, word_evidence[stem_word_ids])[buckets],
        )
    neg_log_prior = np.log(len(words) / _EXPECTED_INSULTS)
    return (
        word_evidence
        + np.clip(
            stem_evidence - word_evidence - _CHANCE_EVIDENCE, 0, max(neg_log_prior, 0)
        )
        - neg_log_prior
    )


def _choose_landmarks(
    sentences: SentenceBatch,
    insult_log_odds: np.ndarray,
    in_toxic_text: np.ndarray,
    settings: KernelSettings,
) -> SubsequenceKernel:
    """Build a kernel from the likeliest insults and the common clean words most similar to them."""
    words = sentences.vocabulary
    n_landmarks = settings.n_landmarks
    n_candidates = np.clip(
        (insult_log_odds > _SUSPECT_LOG_ODDS).sum(), 1, 2 * n_landmarks // 3
    )
    candidate_ids = np.argsort(-insult_log_odds, kind="stable")[:n_candidates]
    similarity = settings.kernel(words.take(candidate_ids)).weighted(
        words, np.float32(1)
    )
    clean_counts = np.bincount(
        sentences.word, ~in_toxic_text[sentences.sentence], len(words)
    )
    ranked_ids = np.argsort(-clean_counts * similarity**3, kind="stable")
    hard_negative_ids = ranked_ids[~np.isin(ranked_ids, candidate_ids)][
        : n_landmarks - n_candidates
    ]
    return settings.kernel(
        words.take(np.concatenate([candidate_ids, hard_negative_ids]))
    )


def _sentence_features(
    kernel: SubsequenceKernel, sentences: SentenceBatch
) -> np.ndarray:
    """Return each sentence's Nyström features, followed by a constant bias column."""
    projection = kernel.nystroem_map()
    features = np.zeros((len(sentences.text), projection.shape[1] + 1), np.float32)
    features[:, -1] = 1
    word_ids, sentence_ids = distinct_pairs(sentences.word, sentences.sentence)
    sentences_by_word = np.split(
        sentence_ids, np.flatnonzero(run_start_mask(word_ids))[1:]
    )
    feature_blocks = (
        block @ projection for block in kernel.in_steps(sentences.vocabulary)
    )
    for sentence_rows, word_features in zip(
        sentences_by_word, itertools.chain.from_iterable(feature_blocks)
    ):
        features[sentence_rows, :-1] += word_features
    return features


def _build_insult_matcher(
    sentences: SentenceBatch, insult_log_odds: np.ndarray, in_toxic_text: np.ndarray
) -> ObfuscatedInsultMatcher:
    """Build a matcher for high-confidence insults.

    Words seen in clean texts are treated as benign, however closely they resemble an insult.
    """
    words = sentences.vocabulary
    benign_words = words.take(
        np.unique(sentences.word[~in_toxic_text[sentences.sentence]])
    ).to_pylist()
    common_letters = (
        letter
        for letter, _ in Counter("".join(benign_words)).most_common(_ALPHABET_SIZE)
    )
    alphabet = "".join(sorted({*string.ascii_lowercase, *common_letters}))
    return ObfuscatedInsultMatcher(
        words.filter(insult_log_odds > _INSULT_LOG_ODDS).to_pylist(),
        benign_words,
        alphabet,
    )


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, weights: np.ndarray
) -> np.ndarray:
    """Minimise the regularised squared hinge loss by Newton's method (Chapelle, 2007).

    Labels are +1 or -1; rows labelled 0 are ignored.
    """
    support = None
    for _ in range(20):
        violators = np.flatnonzero((labels != 0) & (labels * (features @ weights) < 1))
        if np.array_equal(violators, support):
            break
        support = violators
        hessian = np.eye(len(weights)) / cost
        rhs = 0
        for chunk in chunk_by_size(np.ones_like(support), _SENTENCES_PER_STEP):
            block = features[support[chunk]]
            hessian = hessian + block.T @ block
            rhs = rhs + labels[support[chunk]] @ block
        weights = np.linalg.solve(hessian, rhs).astype(np.float32)
    return weights


def _fit_pooling_weights(pooled: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights to the pooled margins, using Platt's smoothed targets."""
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    weights = np.zeros(pooled.shape[1])
    penalty = np.eye(pooled.shape[1]) / 10
    for _ in range(30):
        probabilities = _sigmoid(pooled @ weights)
        hessian = pooled.T * (probabilities * (1 - probabilities)) @ pooled + penalty
        weights -= np.linalg.solve(
            hessian, pooled.T @ (probabilities - targets) + penalty @ weights
        )
    return weights


def train(
    texts: pa.Array, toxic: np.ndarray, settings: KernelSettings
) -> ToxicityModel:
    """Fit the model to a sample of texts with boolean ``toxic`` labels.

    This is multiple-instance learning: every sentence of a clean text is clean, but a toxic text is
    only known to contain some toxic sentence. Training therefore alternates between relabelling
    sentences and refitting the SVM (Andrews et al., 2002). In a toxic text, the highest-margin
    sentence and those containing a likely insult are labelled toxic, and the rest are ignored.
    """
    sentences = SentenceBatch.of(texts)
    in_toxic_text = toxic[sentences.text]
    if in_toxic_text.all() or not in_toxic_text.any():
        pooling = np.array([0, np.log((toxic.sum() + 0.1) / ((~toxic).sum() + 1))])
        return ToxicityModel(
            settings.kernel(sentences.vocabulary[:0]), np.zeros(0), 0.0, pooling
        )
    insult_log_odds = _estimate_insult_log_odds(sentences, toxic)
    kernel = _choose_landmarks(sentences, insult_log_odds, in_toxic_text, settings)
    insult_matcher = _build_insult_matcher(sentences, insult_log_odds, in_toxic_text)
    original_vocabulary = sentences.vocabulary
    sentences = SentenceBatch.of(texts, insult_matcher)
    insult_log_odds = insult_log_odds[
        lookup_word_ids(sentences.vocabulary, original_vocabulary)
    ]
    features = _sentence_features(kernel, sentences)

    has_insult = sentences.sums(insult_log_odds > 0) > 0
    margins = sentences.sums(_sigmoid(insult_log_odds))
    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(_RELABEL_ITERATIONS):
        has_max_margin = (
            margins >= sentences.highest(margins, len(texts))[sentences.text]
        )
        labels = np.where(in_toxic_text, has_max_margin | has_insult, -1).astype(
            np.float32
        )
        weights = _fit_svm(features, labels, settings.cost, weights)
        margins = features @ weights

    # Calibrate the pooling on out-of-fold margins, so that they resemble those of unseen texts.
    for fold in range(_CALIBRATION_FOLDS):
        is_held_out = sentences.text % _CALIBRATION_FOLDS == fold
        fold_weights = _fit_svm(features, labels * ~is_held_out, settings.cost, weights)
        margins[is_held_out] = (features @ fold_weights)[is_held_out]
    pooling = _fit_pooling_weights(_pool_margins(sentences, margins, len(texts)), toxic)
    landmark_weights = kernel.nystroem_map() @ weights[:-1]
    return ToxicityModel(
        kernel, landmark_weights, float(weights[-1]), pooling, insult_matcher
    )


def fit_toxicity_model(
    labelled: DataFrame,
    settings: KernelSettings | None = None,
    *,
    max_examples: int = 2_000,
    max_sample_bytes: int = 8 * 1024 * 1024,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` rows of ``text`` with a 0 or 1 ``toxic`` label.

    Texts may be single sentences or documents. They are sampled without truncation, up to
    ``max_sample_bytes`` in total. Rows with a null label or no words are ignored. If only one
    class remains, every text that contains words gets the same score.
    """
    examples = labelled.select("text", F.col("toxic").cast("boolean").alias("label"))
    sample = sample_balanced_examples(examples, max_examples, max_sample_bytes)
    toxic = np.array(sample["label"].to_pylist(), bool)
    return train(sample["text"].combine_chunks(), toxic, settings or KernelSettings())


def fit_from_document_labels(
    documents: DataFrame, labels: DataFrame, max_labels: int = 200_000, **options: int
) -> ToxicityModel:
    """Run ``fit_toxicity_model`` with labels from a separate table of ``doc_id`` and ``toxic``.

    Labels are downsampled to at most about ``max_labels``, half from each class, so that the join
    does not need to shuffle the corpus. A document with conflicting labels is treated as toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    n_toxic, n_clean = doc_labels.select(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    class_size = F.when(F.col("toxic"), max(1, n_toxic)).otherwise(max(1, n_clean))
    sampled_labels = doc_labels.dropna().filter(
        is_sampled("doc_id", max_labels / 2 / class_size)
    )
    labelled = lookup_join(
        select_id_and_text(documents),
        sampled_labels,
        ["doc_id"],
        "inner",
        row_id="text",
    )
    return fit_toxicity_model(labelled, **options)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the document is toxic.

    A text that is null or has no letters scores 0. Every input row produces an output row,
    including duplicates and rows with a null id, and identical texts get identical scores. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    get_margin_cache = cache_per_worker(
        documents.sparkSession, lambda: WordCache(model.word_margins)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            scores = model.score(batch["text"], get_margin_cache())
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_id_and_text(documents).mapInArrow(
        score_partition, "doc_id long, score double"
    )
