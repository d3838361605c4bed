"""Vectorized helpers for Arrow text batches: size-bounded splitting, tokenization and caching."""

from __future__ import annotations

import ctypes
import string
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterdeck.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 2 * 1024 * 1024

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Byte translation tables for ``split_words``. Both lowercase A-Z. The second also treats every
# non-alphanumeric ASCII character as a delimiter.
WHITESPACE_SPLIT_TABLE = bytes(range(256)).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in WHITESPACE_SPLIT_TABLE
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the group that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def span_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, n_items: int
) -> np.ndarray:
    """Return a mask that is True for each position covered by at least one span."""
    n_starts, n_ends = (
        np.bincount(indices, minlength=n_items + 1) for indices in (starts, ends)
    )
    return np.cumsum(n_starts - n_ends)[:-1] > 0


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two arrays of 31-bit integers, in ascending order."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``; an oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _release_unused_memory() -> None:
    """Release unused memory held by the Arrow memory pool and, on Linux, by glibc's allocator."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to at most ``max_bytes`` of ``text``; an oversized text gets its own batch.

    Python workers are reused across tasks, so unused memory is released after the last batch.
    Otherwise a worker would retain one operator's peak memory while the executor runs the next.
    """
    pending = []
    for input_batch in filter(len, batches):
        batch = pa.concat_batches([*pending, input_batch]) if pending else input_batch
        *full_chunks, last_chunk = chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        )
        yield from (batch[chunk] for chunk in full_chunks)
        pending = [batch[last_chunk]]
    yield from pending
    _release_unused_memory()


def texts_to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must not be null."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf8_to_texts(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``texts_to_utf8``."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def split_words(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """Translate bytes with ``table``, split on whitespace and return words and per-text offsets."""
    data, offsets = texts_to_utf8(texts)
    tokens = pc.ascii_split_whitespace(
        utf8_to_texts(data.tobytes().translate(table), offsets)
    )
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def build_vocabulary(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``words``, returning the vocabulary and each word's index in it."""
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def lookup_word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 for out-of-vocabulary words."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy().astype(np.int64)


class WordCache:
    """Memoizes an expensive per-word function within a memory budget of ``max_bytes``.

    When full, it evicts the newer half of its entries, since frequent words tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 * 1024 * 1024
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._values = compute(self._words)

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        """Return the values for an array of distinct words, computing only the cache misses."""
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            n_retained = len(self._words) // 2
            self._words, self._values = (
                self._words[:n_retained],
                self._values[:n_retained],
            )
        word_ids = pc.index_in(self._words, vocabulary)
        indices = np.full(len(vocabulary), -1)
        indices[word_ids.drop_null().to_numpy()] = pc.indices_nonzero(
            word_ids.is_valid()
        ).to_numpy()
        misses = vocabulary.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        self._values = pa.concat_arrays([self._values, self._compute(misses)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._values.take(indices)


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and per-word offsets."""
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    padded = pc.binary_join_element_wise(space, words, space, empty)
    code_points = np.frombuffer(
        texts_to_utf8(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_offsets(pc.utf8_length(padded).to_numpy())


def hash_subwords(
    words: pa.Array, lengths: range, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and hash bucket of every character n-gram, for each n in ``lengths``.

    The padding spaces at both ends of a word count as characters.
    """
    code_points, offsets = to_code_points(words)
    word_ids = offsets_to_group_ids(offsets)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for length in range(1, lengths.stop):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        if length in lengths:
            within_word = word_ids[: len(hashes)] == word_ids[length - 1 :]
            yield word_ids[: len(hashes)][within_word], hashes[within_word] % n_buckets
