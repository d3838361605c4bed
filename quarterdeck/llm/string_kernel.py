"""A gap-weighted subsequence kernel between words (Lodhi et al., 2002).

Two words are similar if they share character trigrams, including their boundary markers. A trigram
may skip characters, and its weight decays with each one skipped, so the kernel is robust to
inserted, doubled or deleted letters.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quarterdeck.llm.batches import (
    chunk_by_size,
    to_code_points,
    offsets_to_group_ids,
    concat_ranges,
    run_start_mask,
)
from quarterdeck.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_SKIPPED = 3

_MATCHES_PER_STEP = 250_000
_WORDS_PER_STEP = 1_024


def _build_trigram_vectors(
    words: pa.Array, decay: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit vectors as (trigram, word index, value) arrays, sorted by trigram."""
    code_points, offsets = to_code_points(words)
    # Map each letter to one byte. Beyond Latin-1, letters within one alphabet remain distinct.
    letters = np.where(code_points < 256, code_points, code_points % 128 + 128).astype(
        np.int64
    )
    word_ids, keys = offsets_to_group_ids(offsets), []
    n_remaining = offsets[word_ids + 1] - np.arange(len(code_points))
    for middle, last in itertools.combinations(range(1, MAX_SKIPPED + 3), 2):
        starts = np.flatnonzero(n_remaining > last)
        trigrams = (
            letters[starts] << 16
            | letters[starts + middle] << 8
            | letters[starts + last]
        )
        keys.append(trigrams << 36 | word_ids[starts] << 4 | last - 2)
    keys = np.sort(np.concatenate(keys))
    is_run_start = run_start_mask(keys >> 4)
    values = np.bincount(
        np.cumsum(is_run_start) - 1, (decay ** np.arange(16))[keys & 15]
    )
    trigrams = keys[is_run_start] >> 36
    word_ids = keys[is_run_start] >> 4 & 0xFFFFFFFF
    return (
        trigrams,
        word_ids,
        values / np.sqrt(np.bincount(word_ids, values * values))[word_ids],
    )


class SubsequenceKernel:
    """Normalized kernel against ``landmarks``, raised to ``degree`` to suppress chance matches."""

    def __init__(self, landmarks: pa.Array, decay: float, degree: int):
        self.landmarks = landmarks
        self._decay = decay
        self._degree = degree
        self._triple, self._landmark, self._value = _build_trigram_vectors(
            landmarks, decay
        )

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        trigrams, word_ids, values = _build_trigram_vectors(words, self._decay)
        starts = np.searchsorted(trigrams, self._triple, "left")
        sizes = np.searchsorted(trigrams, self._triple, "right") - starts
        row_offsets = word_ids * len(self.landmarks)
        cosines = np.zeros(len(words) * len(self.landmarks))
        for chunk in chunk_by_size(sizes, _MATCHES_PER_STEP):
            match_idx = concat_ranges(starts[chunk], sizes[chunk])
            flat_idx = row_offsets[match_idx] + np.repeat(
                self._landmark[chunk], sizes[chunk]
            )
            np.add.at(
                cosines,
                flat_idx,
                values[match_idx] * np.repeat(self._value[chunk], sizes[chunk]),
            )
        kernel = cosines = cosines.astype(np.float32).reshape(
            len(words), len(self.landmarks)
        )
        for _ in range(1, self._degree):
            kernel = kernel * cosines
        return kernel

    def in_steps(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel rows for ``words`` in batches of bounded size."""
        for start in range(0, len(words), _WORDS_PER_STEP):
            yield self(words[start : start + _WORDS_PER_STEP])

    def weighted(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each word's kernel row."""
        return np.hstack(
            [[], *((rows * weights).sum(axis=1) for rows in self.in_steps(words))]
        )

    def nystroem_map(self) -> np.ndarray:
        """Return the Nystroem projection matrix for kernel rows.

        Dot products of the projected features approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self(self.landmarks).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4
        return (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)
