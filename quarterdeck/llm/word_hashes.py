"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from quarterdeck.llm.batches import (
    WHITESPACE_SPLIT_TABLE,
    split_words,
    build_vocabulary,
)
from quarterdeck.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SEED = 42

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each text."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(SEED)), np.uint64, len(encoded)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the whitespace-delimited words (A-Z lowercased) and each text's offsets."""
    words, text_offsets = split_words(texts, WHITESPACE_SPLIT_TABLE)
    vocabulary, vocab_indices = build_vocabulary(words)
    return hash_texts(vocabulary)[vocab_indices], text_offsets


def combine_hashes(state: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` into the hash ``state`` element-wise."""
    state = (state + values) * _MULTIPLIER
    return state ^ state >> 32


def hash_ngrams(word_hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of the n-gram at each start; cost is independent of ``length``."""
    powers, inverse_powers = (
        np.full(len(word_hashes), base).cumprod() for base in (_MULTIPLIER, _INVERSE)
    )
    prefix_sums = np.cumulative_sum(word_hashes * powers, include_initial=True)
    return combine_hashes(
        0, (prefix_sums[starts + length] - prefix_sums[starts]) * inverse_powers[starts]
    )
