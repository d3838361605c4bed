"""Encode texts as token ids, caching by word so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quarterdeck.llm.batches import (
    WordCache,
    chunk_by_size,
    sizes_to_offsets,
    texts_to_utf8,
    utf8_to_texts,
    build_vocabulary,
)
from quarterdeck.llm.corpus import cache_per_worker
from quarterdeck.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_BYTES_PER_CALL = 32 * 1024

# Normalizers whose output for a word does not depend on the surrounding words.
_WORD_SAFE_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}]

# The two published patterns that never let a token span a split point: byte-level BPE's, which is
# built into its pre-tokenizer, and word-level BPE's, which also drops all whitespace.
_BYTE_LEVEL_PRE_TOKENIZER = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_LEVEL_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# The steps above never split a matching word, and they map each of its characters independently.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], f"{name}.json")


def _byte_membership_mask(data: bytes, characters: str) -> np.ndarray:
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.translate(lookup_table), bool)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly at positions where word-splitting tokenizers always start a token.

    Splits occur before whitespace that follows a visible ASCII character, before a space that
    precedes one, and before sentence punctuation that follows an ASCII letter. Returns the words
    and each text's offsets into them.
    """
    data, text_offsets = texts_to_utf8(texts)
    data = data.tobytes()
    is_visible = _byte_membership_mask(
        data, string.ascii_letters + string.digits + string.punctuation
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & _byte_membership_mask(data, string.whitespace)[1:]
    )
    is_boundary[1:-1] |= (
        _byte_membership_mask(data, string.ascii_letters)[:-1]
        & _byte_membership_mask(data, ".,;:!?")[1:]
    )
    is_boundary[:-2] |= _byte_membership_mask(data, " ")[:-1] & is_visible[1:]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return utf8_to_texts(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether the definition guarantees that ``_pre_tokenize`` preserves the token ids."""
    first_step, *other_steps = _get_pipeline_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    safe_normalizers = _WORD_SAFE_NORMALIZERS + [_COLLAPSE_WHITESPACE_NORMALIZER] * (
        first_step == _WORD_LEVEL_PRE_TOKENIZER
    )
    added_tokens = definition["added_tokens"]
    pieces, _ = _pre_tokenize(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        (
            first_step == _WORD_LEVEL_PRE_TOKENIZER
            or first_step.items()
            >= (_BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": True}).items()
        )
        and all(
            step.items() >= _BYTE_LEVEL_PRE_TOKENIZER.items() for step in other_steps
        )
        and all(
            step in safe_normalizers
            for step in _get_pipeline_steps(definition["normalizer"], "normalizers")
        )
        and len(pieces) == len(added_tokens)
        and not any(
            _PLAIN_WORD.fullmatch(f"{token['content']}a") for token in added_tokens
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    id_chunks = [pa.array([], pa.list_(pa.uint32()))]
    for chunk in chunk_by_size(np.diff(texts_to_utf8(texts)[1]), _BYTES_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            texts[chunk].to_pylist(), add_special_tokens=False
        )
        id_chunks.append(
            pa.array([encoding.ids for encoding in encodings], id_chunks[0].type)
        )
    return pa.concat_arrays(id_chunks)


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder for pre-tokenized words.

    Words matching ``_PLAIN_WORD`` go directly to the model, which takes half the time.
    """

    def preprocess(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    translation_table = [preprocess(chr(code_point)) for code_point in range(256)]
    tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if _PLAIN_WORD.fullmatch(word):
            return [token.id for token in tokenize(word.translate(translation_table))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return lambda words: pa.array(
        map(encode_word, words.to_pylist()), pa.list_(pa.uint32())
    )


class Encoder:
    """Wraps a ``tokenizers`` tokenizer with special tokens, padding and truncation disabled.

    Falls back to encoding whole texts if tokens may depend on neighbouring words.
    ``encode_words`` takes pre-tokenized words and bypasses the cache.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.splits_at_words = _supports_word_splitting(json.loads(definition))
        self._encode_whole = partial(_encode_whole, tokenizer)
        # A bound method would put the cache in a reference cycle an idle worker may never collect.
        self.encode_words = (
            _make_word_encoder(tokenizer)
            if self.splits_at_words
            else self._encode_whole
        )
        self._word_ids = WordCache(self.encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of token ids for each text."""
        return (
            self._encode_by_word(texts)
            if self.splits_at_words
            else self._encode_whole(texts)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = _pre_tokenize(texts)
        vocabulary, vocab_indices = build_vocabulary(words)
        token_ids = self._word_ids(vocabulary).take(vocab_indices)
        token_offsets = sizes_to_offsets(token_ids.value_lengths().to_numpy())[
            text_offsets
        ]
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), token_ids.flatten()
        )


class TokenCounter:
    """Counts tokens for several tokenizers, sharing pre-tokenization and word cache lookups."""

    def __init__(self, definitions: Iterable[str]):
        self._encoders = [Encoder(definition) for definition in definitions]
        self._word_counts = WordCache(self._count_words)

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array per tokenizer with the token count of each text."""
        if not all(encoder.splits_at_words for encoder in self._encoders):
            return [
                encoder.encode(texts).value_lengths().to_numpy()
                for encoder in self._encoders
            ]
        words, text_offsets = _pre_tokenize(texts)
        vocabulary, vocab_indices = build_vocabulary(words)
        count_matrix = (
            self._word_counts(vocabulary)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self._encoders))
        )
        return [
            np.diff(sizes_to_offsets(counts.take(vocab_indices))[text_offsets])
            for counts in count_matrix.T
        ]

    def _count_words(self, words: pa.Array) -> pa.FixedSizeListArray:
        counts = [
            encoder.encode_words(words).value_lengths() for encoder in self._encoders
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.column_stack(counts).ravel(), len(counts)
        )


def make_encoder_provider(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a getter for a per-worker ``Encoder``; only the driver needs the tokenizer file."""
    definition = Path(path).read_text(encoding="utf-8")
    return cache_per_worker(spark, lambda: Encoder(definition))


def make_counter_provider(
    spark: SparkSession, paths: Iterable[str]
) -> Callable[[], TokenCounter]:
    """Return a getter for a per-worker ``TokenCounter`` built from the given tokenizer files."""
    definitions = [Path(path).read_text(encoding="utf-8") for path in paths]
    return cache_per_worker(spark, lambda: TokenCounter(definitions))
