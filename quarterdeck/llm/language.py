"""Language identification by averaged subword embeddings and a linear softmax.

Each text is represented by the mean embedding of its words' hashed character n-grams (Joulin et
al., 2017). The model is trained with stochastic gradient descent (SGD) on a bounded sample, and
inference runs on the executors over the full texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterdeck.llm.batches import (
    PUNCTUATION_SPLIT_TABLE,
    WordCache,
    sizes_to_offsets,
    hash_subwords,
    offsets_to_group_ids,
    concat_ranges,
    split_words,
    split_text_batches,
    build_vocabulary,
)
from quarterdeck.llm.corpus import (
    with_small_arrow_batches,
    cache_per_worker,
    text_or_empty,
    sample_balanced_examples,
)
from quarterdeck.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_SUBWORD_LENGTHS = range(2, 5)
_NON_LETTER_SPLIT_TABLE = PUNCTUATION_SPLIT_TABLE.translate(
    bytes.maketrans(b"0123456789", b" " * 10)
)
_MAX_SNIPPET_WORDS = 48
_BATCH_SIZE = 64
_CALIBRATION_FRACTION = 0.2
_CALIBRATION_SNIPPETS = 2_048
_TEMPERATURES = np.geomspace(0.25, 8, 31)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sum_rows_by_group(
    table: np.ndarray, row_indices: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the selected rows of ``table`` by group."""
    sums = [
        np.bincount(group_ids, np.ascontiguousarray(column)[row_indices], n_groups)
        for column in table.T
    ]
    return np.stack(sums, axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """Subword ``embeddings``, calibrated softmax ``weights`` and the minimum accepted score."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    min_score: float

    def word_sums(self, words: pa.Array) -> pa.FixedSizeListArray:
        """Return each word's summed subword embeddings, followed by its subword count."""
        n_buckets, dimensions = self.embeddings.shape
        sums = np.zeros((len(words), dimensions + 1), np.float32)
        for word_ids, buckets in hash_subwords(words, _SUBWORD_LENGTHS, n_buckets):
            sums[:, :-1] += _sum_rows_by_group(
                self.embeddings, buckets.astype(np.intp), word_ids, len(words)
            )
            sums[:, -1] += np.bincount(word_ids, minlength=len(words))
        return pa.FixedSizeListArray.from_arrays(sums.ravel(), dimensions + 1)

    def predict(self, texts: pa.Array, word_cache: WordCache) -> dict[str, np.ndarray]:
        """Return ``lang_pred``, ``score`` and ``rejected`` for each text."""
        words, offsets = split_words(pc.utf8_lower(texts), _NON_LETTER_SPLIT_TABLE)
        vocabulary, word_ids = build_vocabulary(words)
        word_sums = (
            word_cache(vocabulary)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.weights) + 1)
        )
        sums = _sum_rows_by_group(
            word_sums,
            word_ids.astype(np.intp),
            offsets_to_group_ids(offsets),
            len(texts),
        )
        probs = _softmax(sums[:, :-1] / np.maximum(sums[:, -1:], 1) @ self.weights)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        top_language = np.array(self.languages)[probs.argmax(axis=1)]
        language = np.where(has_letter, top_language, UNDETERMINED)
        score = np.where(language == UNDETERMINED, 0.0, probs.max(axis=1))
        rejected = ~has_letter | (score < self.min_score)
        return {"lang_pred": language, "score": score, "rejected": rejected}


class _SnippetSampler:
    """Samples short word spans at random positions, since short texts are hardest to classify."""

    def __init__(self, texts: pa.Array, n_buckets: int, rng: np.random.Generator):
        words, self._text_bounds = split_words(
            pc.utf8_lower(texts), _NON_LETTER_SPLIT_TABLE
        )
        vocabulary, self._words = build_vocabulary(words)
        subwords = hash_subwords(vocabulary, _SUBWORD_LENGTHS, n_buckets)
        word_ids, buckets = map(np.concatenate, zip(*subwords))
        self._buckets = buckets[np.argsort(word_ids, kind="stable")].astype(np.intp)
        self._n_subwords = np.bincount(word_ids)
        self._first_subword = sizes_to_offsets(self._n_subwords)
        self._random = rng

    def draw(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one snippet per text index and return each subword's snippet id and bucket."""
        n_words = np.diff(self._text_bounds)[texts]
        target_sizes = _MAX_SNIPPET_WORDS ** self._random.random(len(texts))
        sizes = np.minimum(target_sizes.astype(int), n_words)
        starts = self._text_bounds[texts] + self._random.integers(n_words - sizes + 1)
        word_ids = self._words[concat_ranges(starts, sizes)]
        n_subwords = self._n_subwords[word_ids]
        buckets = self._buckets[
            concat_ranges(self._first_subword[word_ids], n_subwords)
        ]
        return (
            np.repeat(offsets_to_group_ids(sizes_to_offsets(sizes)), n_subwords),
            buckets,
        )


def _sgd_step(
    embeddings: np.ndarray,
    weights: np.ndarray,
    subwords: tuple[np.ndarray, np.ndarray],
    labels: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one in-place SGD update for the cross-entropy loss on a batch of snippets."""
    snippet_ids, buckets = subwords
    active_buckets, column_indices = np.unique(buckets, return_inverse=True)
    counts = np.bincount(
        snippet_ids * len(active_buckets) + column_indices,
        minlength=len(labels) * len(active_buckets),
    )
    frequencies = counts.reshape(len(labels), -1).astype(np.float32)
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    mean_embeddings = frequencies @ embeddings[active_buckets]
    logit_grads = _softmax(mean_embeddings @ weights)
    logit_grads[np.arange(len(labels)), labels] -= 1
    embeddings[active_buckets] -= (
        learning_rate * frequencies.T @ (logit_grads @ weights.T)
    )
    weights -= learning_rate / len(labels) * mean_embeddings.T @ logit_grads


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, precision: float
) -> tuple[float, float]:
    """Return the temperature minimising log loss and the lowest threshold meeting ``precision``."""
    rows = np.arange(len(labels))
    label_probs = np.array([_softmax(logits / t)[rows, labels] for t in _TEMPERATURES])
    temperature = float(
        _TEMPERATURES[np.log(label_probs + 1e-12).mean(axis=1).argmax()]
    )
    scores = _softmax(logits / temperature).max(axis=1)
    descending_order = np.argsort(-scores)
    accuracy = np.cumsum((logits.argmax(axis=1) == labels)[descending_order]) / (
        rows + 1
    )
    return temperature, float(
        scores[descending_order][accuracy >= precision].min(initial=1.0)
    )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    max_examples: int = 4_000,
    max_sample_bytes: int = 8 * 1024 * 1024,
    precision: float = 0.9,
    score_limits: tuple[float, float] = (0.5, 0.9),
    n_buckets: int = 2**16,
    dimensions: int = 16,
    n_steps: int = 400,
    learning_rate: float = 2.0,
    seed: int = 42,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_examples`` untruncated texts.

    The sample is capped at ``max_sample_bytes`` in total, and about 20% of it is held out from
    training. Held-out snippets are used to calibrate scores by temperature scaling and to choose
    the rejection threshold: the lowest score at which the accepted snippets reach the given
    ``precision``, clipped to ``score_limits``.

    Rows with a null ``lang`` or without letters are ignored. If no training examples remain, the
    model labels every text as undetermined and rejects only those without letters.
    """
    examples_df = labelled_df.select(
        "text", F.col("lang").cast("string").alias("label")
    )
    sample = sample_balanced_examples(examples_df, max_examples, max_sample_bytes)
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL"))
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((n_buckets, dimensions), np.float32)
    if sample.num_rows == 0:
        return LanguageModel([UNDETERMINED], embeddings, np.zeros((dimensions, 1)), 0.0)
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    weights = rng.normal(size=(dimensions, len(languages))).astype(np.float32)
    sampler = _SnippetSampler(sample["text"].combine_chunks(), n_buckets, rng)

    is_holdout = rng.random(len(labels)) < _CALIBRATION_FRACTION
    is_holdout[np.unique(labels, return_index=True)[1]] = False
    for lr in np.linspace(learning_rate, 0, n_steps, endpoint=False).tolist():
        text_ids = rng.choice(np.flatnonzero(~is_holdout), _BATCH_SIZE)
        _sgd_step(embeddings, weights, sampler.draw(text_ids), labels[text_ids], lr)

    text_ids = rng.choice(
        np.flatnonzero(is_holdout | ~is_holdout.any()), _CALIBRATION_SNIPPETS
    )
    snippet_ids, buckets = sampler.draw(text_ids)
    mean_embeddings = (
        _sum_rows_by_group(embeddings, buckets, snippet_ids, len(text_ids))
        / np.bincount(snippet_ids)[:, None]
    )
    temperature, min_score = _calibrate(
        mean_embeddings @ weights, labels[text_ids], precision
    )
    min_score = float(np.clip(min_score, *score_limits))
    column_major_embeddings = np.asfortranarray(embeddings)
    return LanguageModel(
        languages.tolist(), column_major_embeddings, weights / temperature, min_score
    )


def _predict_languages(
    df: DataFrame, model: LanguageModel, keep_text: bool
) -> DataFrame:
    get_word_cache = cache_per_worker(
        df.sparkSession, lambda: WordCache(model.word_sums)
    )
    columns_to_drop = [] if keep_text else ["text"]

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            output_batch = batch.drop_columns(columns_to_drop)
            for name, values in model.predict(batch["text"], get_word_cache()).items():
                output_batch = output_batch.append_column(name, pa.array(values))
            yield output_batch

    prediction_schema = StructType.fromDDL(
        "lang_pred string, score double, rejected boolean"
    )
    schema = StructType([*df.drop(*columns_to_drop).schema, *prediction_schema])
    return with_small_arrow_batches(df).mapInArrow(predict_batches, schema)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document.

    Returns ``doc_id``, the most likely language ``lang_pred``, its probability ``score`` and
    ``rejected``. A text that is null or has no letters is labelled ``und``, scores 0 and is
    rejected. Every input row produces one output row, including duplicates and rows with a null id.
    Ties are broken by language name. Texts are never truncated, other columns are ignored, and
    empty input returns no rows.
    """
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    return _predict_languages(texts_df, model, keep_text=False)


def drop_unidentified_languages(
    documents: DataFrame, model: LanguageModel
) -> DataFrame:
    """Keep the documents whose language score meets the model's threshold, preserving all columns.

    Texts that are null or have no letters are dropped. Duplicate rows are either all kept or all
    dropped. Any column names are allowed, and empty input returns no rows.
    """
    packed_df = documents.select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "text"
    )
    predictions_df = _predict_languages(
        packed_df.withColumn("text", text_or_empty()), model, keep_text=True
    )
    restored_row = F.col("row").withField("text", F.col("text")).alias("row")
    return predictions_df.filter("NOT rejected").select(restored_row).select("row.*")
