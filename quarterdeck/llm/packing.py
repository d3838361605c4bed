"""Pack documents into training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.batches import (
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    split_text_batches,
)
from quarterdeck.llm.corpus import select_id_and_text
from quarterdeck.llm.tokenizing import make_encoder_provider
from quarterdeck.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SEQUENCES_PER_GROUP = 2**32


class FirstFitPacker:
    """First-fit bin packer backed by a tournament tree.

    Each node stores the maximum remaining capacity of the bins in its subtree, so finding the
    leftmost bin that fits an item and updating that bin each take O(log n) time.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._n_bins = 1
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Add an item to the first bin it fits in and return the bin index and offset."""
        if self._room[1] < size:
            self._double()
        tree, node = self._room, 1
        while node < self._n_bins:
            node = 2 * node if tree[2 * node] >= size else 2 * node + 1
        placement = node - self._n_bins, self._capacity - tree[node]
        tree[node] -= size
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return placement

    def _double(self) -> None:
        leaves = self._room[self._n_bins :] + [self._capacity] * self._n_bins
        self._n_bins = len(leaves)
        self._room = tree = [0] * len(leaves) + leaves
        for node in range(len(leaves) - 1, 0, -1):
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int, max_length: int
) -> pa.RecordBatch:
    """Append ``end_id`` to each document and split it into pieces of up to ``max_length`` tokens."""
    tokens = np.insert(
        token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[1:], end_id
    )
    doc_tokens = token_ids.value_lengths().to_numpy().astype(np.int64) + 1
    n_pieces = -(-doc_tokens // max_length)
    doc_indices = offsets_to_group_ids(sizes_to_offsets(n_pieces))
    starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * max_length
    lengths = np.minimum(doc_tokens[doc_indices] - starts, max_length)
    offsets = (sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(tokens.astype(TOKEN_ID_DTYPE, copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    max_length: int = 2_048,
    documents_per_group: int = 2_000,
    seed: int = 42,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``max_length`` tokens.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields one token.
    A document is split only at multiples of ``max_length``. The pieces are assigned to groups by a
    seeded hash, which mixes the sources and limits the input size of each packer. Spark sorts each
    group by descending length, breaking ties by id, and streams its pieces through
    ``FirstFitPacker``. The token ids are shuffled only once.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``,
    ``doc_tokens``, ``ids`` as little-endian uint32 values, ``sequence_id`` and ``offset`` within
    the sequence. Duplicate rows and rows with a null id are packed like any other. Other columns
    are ignored, and an empty input returns no rows.
    """
    if max_length < 1 or documents_per_group < 1:
        raise ValueError("max_length and documents_per_group must be positive")
    get_encoder = make_encoder_provider(documents.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield _split_into_pieces(
                batch["doc_id"], get_encoder().encode(batch["text"]), end_id, max_length
            )

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = None
        packer = FirstFitPacker(max_length)
        for batch in batches:
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    packer = FirstFitPacker(max_length)
                bin_index, offset = packer.place(length)
                sequence_ids.append(group * _SEQUENCES_PER_GROUP + bin_index)
                offsets.append(offset)
            packed = batch.drop_columns("group")
            packed = packed.append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield packed.append_column("offset", pa.array(offsets, pa.int64()))

    n_groups = max(1, math.ceil(documents.count() / documents_per_group))
    piece_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "ids")
    return (
        select_id_and_text(documents)
        .mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn("group", F.pmod(piece_hash, F.lit(n_groups)))
        .repartition("group")
        .sortWithinPartitions(
            "group", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
        .mapInArrow(assign_sequences, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, max_length: int = 2_048
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the piece ``offsets`` and ``ids``. ``ids`` is padded to
    ``max_length`` tokens, unless ``n_tokens`` is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        max_length
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    n_bytes = (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int")
    return sequences.withColumn("ids", F.rpad("ids", n_bytes, padding))
