"""Sentence and word tokenization that detects insults obfuscated by spacing or extra letters."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterdeck.llm.batches import (
    sizes_to_offsets,
    distinct_pairs,
    offsets_to_group_ids,
    concat_ranges,
    run_start_mask,
    texts_to_utf8,
    utf8_to_texts,
    build_vocabulary,
)
from quarterdeck.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Longer sentences are split into sliding windows of this many words, with 50% overlap.
MAX_SENTENCE_WORDS = 24

# Longer words are split into chunks of this size and scanned for insults at every letter offset.
MAX_WORD_BYTES = 64

# Shorter insults would produce too many false positives.
_MIN_INSULT_LETTERS = 4
_UNUSED_BITS = 10
_BYTE_WEIGHTS = np.random.default_rng(42).integers(2**32, size=256, dtype=np.uint32)

_OTHER, _LETTER, _STOP, _SPACE, _LINE_END = range(5)
_BYTE_CLASSES = np.where(np.arange(256) > 127, _LETTER, _OTHER).astype(np.uint8)
_BYTE_CLASSES[list(string.ascii_lowercase.encode())] = _LETTER
_BYTE_CLASSES[list(b".!?")] = _STOP
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(b"\n")] = _LINE_END


def _prefix_hashes(letters: np.ndarray) -> np.ndarray:
    return np.cumsum(np.insert(_BYTE_WEIGHTS[letters], 0, 0), dtype=np.uint32)


def _hash_words(words: Iterable[str]) -> np.ndarray:
    letters, offsets = texts_to_utf8(pa.array(words, pa.string()))
    return np.diff(_prefix_hashes(letters)[offsets])


def _max_word_bytes(words: Iterable[str]) -> int:
    return max((len(word.encode()) for word in words), default=0)


class ObfuscatedInsultMatcher:
    """Finds spans of letters that match one of the ``insults`` with at most one inserted letter.

    A span may cross any number of token boundaries. It may contain one extra letter from
    ``alphabet``, unless the result is in ``benign_words``. Spans are prefiltered by an additive
    hash, so only likely matches are decoded and compared.
    """

    def __init__(
        self, insults: Iterable[str], benign_words: Iterable[str], alphabet: str
    ) -> None:
        self.insults = {
            insult for insult in insults if len(insult) >= _MIN_INSULT_LETTERS
        }
        self.alphabet = alphabet
        self.lookalikes = {word for word in benign_words if self._shortened(word)}
        self._sums = _hash_words(self.insults)[:, None] + _hash_words(["", *alphabet])
        self._longest = _max_word_bytes(self.insults) + _max_word_bytes(alphabet)

    def _shortened(self, candidate: str) -> set[str]:
        positions = (
            pos for pos, letter in enumerate(candidate) if letter in self.alphabet
        )
        return {
            candidate[:pos] + candidate[pos + 1 :] for pos in positions
        } & self.insults

    def _insults_in(self, candidate: str) -> list[str]:
        if candidate in self.insults:
            return [candidate]
        return (
            [] if candidate in self.lookalikes else sorted(self._shortened(candidate))
        )

    def find(
        self, letters: np.ndarray, token_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the start offsets and matched insults of spans aligned to ``token_offsets``."""
        hash_filter = np.zeros(2 ** (32 - _UNUSED_BITS), bool)
        hash_filter[self._sums >> _UNUSED_BITS] = True
        hashes = _prefix_hashes(letters)[token_offsets]
        start_idx = np.arange(len(token_offsets) - 1)
        max_stops = token_offsets + self._longest
        token_offsets = np.append(token_offsets, 2**62)
        spans = [np.empty((2, 0), np.int64)]
        for n_tokens in range(1, self._longest + 1):
            start_idx = start_idx[
                token_offsets[start_idx + n_tokens] <= max_stops[start_idx]
            ]
            hit_idx = start_idx[
                hash_filter[
                    (hashes[start_idx + n_tokens] - hashes[start_idx]) >> _UNUSED_BITS
                ]
            ]
            spans.append(
                np.stack([token_offsets[hit_idx], token_offsets[hit_idx + n_tokens]])
            )
        starts, stops = np.hstack(spans)
        in_one_text = (
            stops <= text_offsets[np.searchsorted(text_offsets, starts, "right")]
        )
        starts, sizes = starts[in_one_text], (stops - starts)[in_one_text]
        candidates = utf8_to_texts(
            letters[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )
        distinct_candidates, candidate_ids = build_vocabulary(candidates)
        matches = map(self._insults_in, distinct_candidates.to_pylist())
        matches = pa.array(matches, pa.list_(pa.large_string())).take(candidate_ids)
        return np.repeat(starts, matches.value_lengths().to_numpy()), matches.flatten()


def _subdivide_offsets(
    offsets: np.ndarray, steps: np.ndarray | int, letters: np.ndarray
) -> np.ndarray:
    """Split sorted, distinct ``offsets`` every ``steps`` bytes, on UTF-8 character boundaries."""
    n_splits = -(-np.diff(offsets) // steps)
    steps = np.repeat(np.broadcast_to(steps, n_splits.shape), n_splits)
    splits = np.repeat(offsets[:-1], n_splits) + steps * concat_ranges(
        np.zeros_like(n_splits), n_splits
    )
    while (continuation_idx := np.flatnonzero(letters[splits] >> 6 == 0b10)).size:
        splits[continuation_idx] -= 1
    return np.append(splits[run_start_mask(splits)], offsets[-1])


def _sentence_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and size of each sliding window, given sentence ``offsets``."""
    stride = MAX_SENTENCE_WORDS // 2
    sizes = np.diff(offsets)
    n_windows = np.maximum((sizes - 1) // stride, sizes > 0)
    starts = np.repeat(offsets[:-1], n_windows) + stride * concat_ranges(
        np.zeros_like(sizes), n_windows
    )
    return starts, np.minimum(
        np.repeat(offsets[1:], n_windows) - starts, MAX_SENTENCE_WORDS
    )


@dataclass(frozen=True)
class SentenceBatch:
    """Each sentence's ``text`` index and the distinct (``sentence``, ``word``) pairs of a batch."""

    vocabulary: pa.Array
    sentence: np.ndarray
    word: np.ndarray
    text: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, matcher: ObfuscatedInsultMatcher | None = None
    ) -> SentenceBatch:
        """Tokenize texts: lowercase, strip digits and ASCII punctuation, join spaced-out letters.

        Each insult found by ``matcher`` is added as an extra word to every sentence window that
        contains the word where it starts.
        """
        data, text_offsets = texts_to_utf8(pc.utf8_lower(texts))
        byte_classes = np.frombuffer(
            data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
        )
        letters = data[byte_classes == _LETTER]
        non_letter_idx = np.flatnonzero(byte_classes != _LETTER)
        # From here on, offsets index into `letters` rather than the raw bytes.
        non_letter_offsets = non_letter_idx - np.arange(len(non_letter_idx))
        text_offsets = text_offsets - np.searchsorted(non_letter_idx, text_offsets)
        is_space = byte_classes[non_letter_idx] >= _SPACE
        ends_sentence = (byte_classes[non_letter_idx] == _LINE_END) | is_space & (
            byte_classes[non_letter_idx - 1] == _STOP
        )

        token_offsets = np.sort(
            np.concatenate([non_letter_offsets[is_space], text_offsets]), kind="stable"
        )
        token_offsets = token_offsets[run_start_mask(token_offsets)]
        is_single_letter = (
            pc.utf8_length(utf8_to_texts(letters, token_offsets)).to_numpy() == 1
        )
        merge_idx = 1 + np.flatnonzero(is_single_letter[:-1] & is_single_letter[1:])
        word_offsets = np.delete(
            token_offsets, merge_idx[~np.isin(token_offsets[merge_idx], text_offsets)]
        )
        if np.diff(word_offsets).max(initial=0) > MAX_WORD_BYTES:
            steps = np.where(np.diff(token_offsets) > MAX_WORD_BYTES, 1, MAX_WORD_BYTES)
            word_offsets = _subdivide_offsets(word_offsets, MAX_WORD_BYTES, letters)
            token_offsets = _subdivide_offsets(token_offsets, steps, letters)

        sentence_ends = np.sort(
            np.concatenate([non_letter_offsets[ends_sentence], text_offsets])
        )
        window_starts, window_sizes = _sentence_windows(
            np.searchsorted(word_offsets, sentence_ends)
        )
        sentence_ids = offsets_to_group_ids(sizes_to_offsets(window_sizes))
        word_idx = concat_ranges(window_starts, window_sizes)
        words = utf8_to_texts(letters, word_offsets)
        if matcher:
            match_starts, insults = matcher.find(letters, token_offsets, text_offsets)
            match_word_idx = np.searchsorted(word_offsets, match_starts, "right") - 1
            first_window = np.searchsorted(
                window_starts + window_sizes, match_word_idx, "right"
            )
            n_windows = (
                np.searchsorted(window_starts, match_word_idx, "right") - first_window
            )
            sentence_ids = np.concatenate(
                [sentence_ids, concat_ranges(first_window, n_windows)]
            )
            word_idx = np.concatenate(
                [
                    word_idx,
                    len(words) + offsets_to_group_ids(sizes_to_offsets(n_windows)),
                ]
            )
            words = pa.concat_arrays([words, insults])
        vocabulary, word_ids = build_vocabulary(words)
        text_ids = (
            np.searchsorted(text_offsets, word_offsets[window_starts], "right") - 1
        )
        return cls(
            vocabulary, *distinct_pairs(sentence_ids, word_ids[word_idx]), text_ids
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Return the sum of ``word_values`` over each sentence's distinct words."""
        return np.bincount(self.sentence, word_values[self.word], len(self.text))

    def highest(self, sentence_values: np.ndarray, n_texts: int) -> np.ndarray:
        """Return each text's maximum sentence value, or ``-inf`` if it has no sentences."""
        max_values = np.full(n_texts, -np.inf)
        np.maximum.at(max_values, self.text, sentence_values.astype(np.float64))
        return max_values
