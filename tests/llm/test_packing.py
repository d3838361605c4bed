"""Test per-word tokenization, first-fit bin packing and the round trip through packed sequences."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from quarterdeck.llm import queries
from quarterdeck.llm.batches import WordCache
from quarterdeck.llm.packing import (
    FirstFitPacker,
    pack_documents,
    build_padded_sequences,
)
from quarterdeck.llm.tokenizing import Encoder, tokenizer_path
from quarterdeck.sources.tables import read_table
from tests.llm.texts import to_multiset, make_edge_case_rows, make_random_text

FRAGMENTS = [*"aZßÖé Σ́  \n\t\x1f.,!?'7😀", "  ", "'s", "the", "<|endoftext|>"]


@cache
def tokenizer_and_encoder(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def reference_token_ids(text, name="word_bpe_49k"):
    return (
        tokenizer_and_encoder(name)[0].encode(text or "", add_special_tokens=False).ids
    )


def reference_chunks(documents, max_length):
    for doc_id, text in documents:
        ids = np.array([*reference_token_ids(text), 1], "<u4")
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()


def validated_sequence_lengths(chunks):
    """Assert that no sequence has gaps or overlaps, and return the sequence lengths."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    actual = tokenizer_and_encoder(name)[1].encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [reference_token_ids(text, name) for text in texts]


@pytest.mark.parametrize("letter", "fq")
def test_falls_back_to_full_text_when_tokens_span_words(letter):
    tokenizer = Tokenizer(
        models.BPE({letter: 0, " ": 1, f"{letter} ": 2}, [(letter, " ")])
    )
    encoded = Encoder(tokenizer.to_str()).encode(pa.array([f"{letter} {letter}"]))
    assert encoded.to_pylist() == [[2, 0]]


def test_full_cache_evicts_newest_words_and_stays_correct():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([len(word) for word in words.to_pylist()], pa.int64())

    word_cache = WordCache(compute_lengths, max_bytes=50)
    for words in (["a", "bb"], ["bb", "cccc"], ["cccc", "a"]):
        assert word_cache(pa.array(words, pa.large_string())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == ["a", "bb", "cccc", "cccc"]


def test_tournament_tree_placement_matches_linear_search():
    rng = random.Random(4)
    packer = FirstFitPacker(100)
    bin_loads = [0] * 2_000
    for size in (rng.randint(1, 100) for _ in range(2_000)):
        first_fit = next(
            index for index, load in enumerate(bin_loads) if load + size <= 100
        )
        assert packer.place(size) == (first_fit, bin_loads[first_fit])
        bin_loads[first_fit] += size


def test_edge_case_rows_round_trip_through_sequences(corpus):
    documents = make_edge_case_rows() + [
        (n, make_random_text(n % 50, n % 50)) for n in range(200)
    ]
    options = {"end_id": 1, "max_length": 96, "documents_per_group": 50}
    packed = pack_documents(
        corpus(documents), tokenizer_path("word_bpe_49k"), **options
    )
    chunks = packed.collect()
    assert to_multiset(chunk[:5] for chunk in chunks) == to_multiset(
        reference_chunks(documents, 96)
    )
    assert max(validated_sequence_lengths(chunks)) == 96

    sequences = {
        row.sequence_id: row for row in build_padded_sequences(packed, 7, 96).collect()
    }
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
    for row in sequences.values():
        n_pad_tokens = 0 if row.n_tokens.bit_count() == 1 else 96 - row.n_tokens
        assert (
            np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * n_pad_tokens
        )

    reordered = corpus(documents[::-1]).repartition(5)
    assert to_multiset(
        pack_documents(reordered, tokenizer_path("word_bpe_49k"), **options)
    ) == to_multiset(chunks)


def test_single_group_packing_matches_first_fit_decreasing(corpus):
    documents = [(n, make_random_text(n, n % 40)) for n in range(150)]
    bin_loads = [0] * 300
    expected = []
    sorted_chunks = sorted(
        reference_chunks(documents, 64), key=lambda chunk: (-chunk[2], *chunk[:2])
    )
    for doc_id, start, length, *_ in sorted_chunks:
        first_fit = next(
            index for index, load in enumerate(bin_loads) if load + length <= 64
        )
        expected.append((doc_id, start, first_fit, bin_loads[first_fit]))
        bin_loads[first_fit] += length
    options = {"end_id": 1, "max_length": 64}
    packed = pack_documents(
        corpus(documents), tokenizer_path("word_bpe_49k"), **options
    )
    assert to_multiset(
        packed.select("doc_id", "start", "sequence_id", "offset")
    ) == to_multiset(expected)


def test_empty_table(corpus):
    assert pack_documents(
        corpus([]), tokenizer_path("word_bpe_49k"), end_id=1
    ).isEmpty()


def test_packed_pieces_query_matches_reference_with_little_padding(spark, tiny_data):
    documents = (
        read_table(spark, tiny_data, "documents").select("doc_id", "text").collect()
    )
    chunks = queries.packed_pieces(spark, tiny_data).collect()
    expected_chunks = reference_chunks(documents, 2_048)
    expected = (
        (*span, zlib.crc32(ids), total) for *span, total, ids in expected_chunks
    )
    assert to_multiset(chunk[:5] for chunk in chunks) == to_multiset(expected)
    lengths = validated_sequence_lengths(chunks)
    assert max(lengths) <= 2_048
    assert sum(lengths) > 0.97 * 2_048 * len(lengths)
