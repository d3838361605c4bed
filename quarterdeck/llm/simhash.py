"""Near-duplicate detection with SimHash, using pivot distance tables to prune distant pairs.

Fingerprints are deduplicated first, then bucketed into cells by blocks of their bits, so that any
two within the distance threshold share a cell (Manku et al., 2007). Within a cell, each fingerprint
gets a row of Hamming distances to the pivots. By the triangle inequality, the largest difference
between two rows is a lower bound on the distance between their fingerprints, so the exact distance
is only computed for pairs whose rows are close.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.batches import (
    chunk_by_size,
    sizes_to_offsets,
    offsets_to_group_ids,
    split_text_batches,
)
from quarterdeck.llm.components import (
    EDGE_SCHEMA,
    bucket_components,
    union_sets,
    build_star_edges,
)
from quarterdeck.llm.corpus import (
    ROW_KEY_TYPE,
    select_keyed_rows,
    select_keyed_texts,
    exclude_by_row_key,
    stored,
)
from quarterdeck.operators.skew import lookup_join, salted_join
from quarterdeck.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SEED = 42
_BITS = 64
_TARGET_CELL_SIZE = 32
_ROWS_PER_SWEEP = 16_384


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingles' XXH64s."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shifted_words = (
        itertools.islice(words, offset, None) for offset in range(shingle_size)
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def fingerprint_documents(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the ``row_key`` and 64-bit ``fingerprint`` of each document.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than one shingle
    is treated as a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = pa.array(
                [compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
            )
            yield batch.select(["row_key"]).append_column("fingerprint", fingerprints)

    schema = f"row_key {ROW_KEY_TYPE}, fingerprint long"
    return select_keyed_texts(documents).mapInArrow(fingerprint_batches, schema)


def build_block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs get more and wider masks to limit chance collisions within a cell.
    """
    for blocks_per_mask in range(2, 7):
        n_blocks = max_distance + blocks_per_mask
        if n_fingerprints <= _TARGET_CELL_SIZE * 2 ** (
            _BITS * blocks_per_mask / n_blocks
        ):
            break
    bits = np.int64(1) << np.arange(_BITS)
    blocks = [int(bits[offset::n_blocks].sum()) for offset in range(n_blocks)]
    return [
        sum(mask_blocks)
        for mask_blocks in itertools.combinations(blocks, blocks_per_mask)
    ]


def compute_pivot_distances(fingerprints: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return the Hamming distance from each fingerprint to each fixed pivot fingerprint."""
    pivots = np.random.default_rng(SEED).integers(
        2**_BITS, size=n_pivots, dtype=np.uint64
    )
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).astype(
        np.int8
    )


def _find_cell_edges(
    cells: pa.ListArray, max_distance: int, n_pivots: int
) -> pa.RecordBatch:
    """Link close fingerprints in all cells at once, sweeping in order of first-pivot distance."""
    fingerprints = cells.flatten().to_numpy()
    cell_ids = offsets_to_group_ids(sizes_to_offsets(cells.value_lengths().to_numpy()))
    pivot_distances = compute_pivot_distances(fingerprints, n_pivots)
    # Space cells further apart than any distance threshold, so no window spans two cells.
    sort_keys = cell_ids * (2 * _BITS + 1) + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    fingerprints = fingerprints[order]
    pivot_distances = pivot_distances[order]
    sort_keys = sort_keys[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
    roots = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    for step in range(1, int((window_ends - active).max())):
        active = active[active + step < window_ends[active]]
        left = active[roots[active] != roots[active + step]]
        left = left[
            np.abs(pivot_distances[left] - pivot_distances[left + step]).max(axis=1)
            <= max_distance
        ]
        distance = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[left + step]).view(np.uint64)
        )
        left = left[distance <= max_distance]
        union_sets(roots, left, left + step)
    return build_star_edges(fingerprints, fingerprints[roots])


def _build_edges(cells: DataFrame, max_distance: int, n_pivots: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                batch["nodes"].value_lengths().to_numpy(), _ROWS_PER_SWEEP
            ):
                yield _find_cell_edges(batch["nodes"][chunk], max_distance, n_pivots)

    return cells.mapInArrow(find_edges, EDGE_SCHEMA)


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = 4,
    n_pivots: int = 32,
    tile_size: int = 2_048,
) -> DataFrame:
    """Add ``first_row``, the smallest ``row_key`` in each connected component of near duplicates.

    ``n_pivots`` and ``tile_size`` (the number of fingerprints per task in an oversized cell) only
    affect performance. ``fingerprints_df`` is scanned twice.
    """
    if not 0 <= max_distance < _BITS or n_pivots < 1:
        raise ValueError("max_distance must be from 0 to 63, and n_pivots positive")
    rank = F.struct(F.isnull("row_key.doc_id").alias("lacks_id"), "row_key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )
    masks = F.lit(build_block_masks(max_distance, distinct_df.count())).cast(
        "array<long>"
    )
    members_df = distinct_df.select(
        F.col("fingerprint").alias("node"), F.explode(masks).alias("mask")
    )
    bucket = F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))
    components_df = bucket_components(
        members_df.select(bucket.alias("bucket"), "node", F.lit(1).alias("weight")),
        partial(_build_edges, max_distance=max_distance, n_pivots=n_pivots),
        tile_size,
    )
    roots_df = distinct_df.join(
        components_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    roots_df = materialize(
        roots_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives_df = roots_df.groupBy("root").agg(
        F.min("rank").alias("first"), F.count("*").alias("size")
    )
    # Materialize so that Spark can split a skewed component that is below the salting threshold.
    representatives_df = materialize(representatives_df.filter("size > 1"))
    groups_df = salted_join(
        roots_df, representatives_df, ["root"], "left", row_id="fingerprint"
    )
    groups_df = groups_df.select(
        "fingerprint", F.coalesce("first", "rank")["row_key"].alias("first_row")
    )
    return salted_join(
        fingerprints_df, groups_df, ["fingerprint"], "inner", row_id="row_key"
    )


def _group_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints_df = stored(
        fingerprint_documents(documents, shingle_words), "fingerprints"
    )
    return group_fingerprints(fingerprints_df, max_distance)


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in each group.

    Fingerprints are linked when at most ``max_distance`` bits differ, and a group is a connected
    component of those links. Null and empty texts have fingerprint zero and are linked like any
    other. Every input row produces an output row, including duplicates. ``component_id`` is null
    only if every id in the group is null. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    return _group_documents(documents, shingle_words, max_distance).select(
        "row_key.doc_id", "fingerprint", F.col("first_row.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one document per group from ``find_near_duplicate_groups``, with all its columns.

    The document with the smallest id is kept. Rows with the same id and text are deduplicated.
    Null and empty texts fall in the same group. Any column names are allowed, and empty input
    returns no rows.
    """
    groups_df = _group_documents(documents, shingle_words, max_distance)
    grouped_by_key = groups_df.groupBy(
        "row_key", (F.col("row_key") == F.col("first_row")).alias("is_first")
    )
    duplicate_keys_df = materialize(
        grouped_by_key.count().filter("NOT is_first OR count > 1")
    )
    unique_df = exclude_by_row_key(documents, duplicate_keys_df)
    repeated_keys_df = duplicate_keys_df.filter("is_first").select("row_key")
    if repeated_keys_df.isEmpty():
        return unique_df
    repeated_rows_df = lookup_join(
        select_keyed_rows(documents),
        repeated_keys_df,
        ["row_key"],
        "left_semi",
        row_id="row_key",
    )
    return unique_df.union(repeated_rows_df.dropDuplicates(["row_key"]).select("row.*"))
