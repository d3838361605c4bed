"""Deduplicate paragraphs and passages, keeping the first occurrence of each.

A paragraph is a long line, a run of short lines or an entire short text. MinHash LSH generates
candidate pairs, exact Jaccard similarity verifies them, and the connected components form the
duplicate clusters. This misses passages copied into the middle of otherwise dissimilar lines, so
``passages`` then searches for exact duplicates in the text left after paragraph deduplication.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.batches import (
    WHITESPACE_SPLIT_TABLE,
    sizes_to_offsets,
    span_coverage_mask,
    distinct_pairs,
    offsets_to_group_ids,
    concat_ranges,
    split_words,
    run_start_mask,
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
    cleanup_shuffle_files,
    select_id_and_text,
    select_keyed_texts,
    row_key,
    split_by_bitmap_filter,
    stored,
)
from quarterdeck.llm.passages import find_duplicate_windows, extract_seeds
from quarterdeck.llm.word_hashes import (
    SEED,
    hash_texts,
    hash_words,
    combine_hashes,
    hash_ngrams,
)
from quarterdeck.operators.skew import salted_join
from quarterdeck.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_UNIT_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, start int, size int, digest long, bands array<long>"
)
_PARAGRAPH_SCHEMA = "node long, text string"
_REWRITTEN_SCHEMA = (
    "doc_id long, text string, removed array<struct<start: long, end: long>>, "
    "n_removed_words long, n_paragraph_words long"
)
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SHINGLES_PER_STEP = 2_048

# Minimum weight per paragraph, so that a tile's paragraph count is bounded as well as its word count.
_MIN_TILE_WEIGHT = 48


@dataclass(frozen=True)
class DedupConfig:
    """Thresholds for duplicate detection.

    Words are split on ASCII whitespace and compared case-insensitively (A-Z only). A paragraph is
    a line of at least ``paragraph_words`` words, a run of shorter non-blank lines with that many
    words in total, or an entire text with at least ``shingle_words`` but fewer than
    ``passage_words`` words.

    Paragraphs are near-duplicates if the Jaccard similarity of their shingles is at least
    ``similarity``. A pair at that threshold is detected with probability ``recall``, and more
    similar pairs with higher probability. An exact duplicate of ``passage_words`` words or more is
    always detected in full, regardless of position. A shorter one is detected only if it is a
    paragraph.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    paragraph_words: int = 20
    passage_words: int = 50
    recall: float = 0.999
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.paragraph_words
            or self.passage_words < 2
        ):
            raise ValueError("a paragraph must hold a shingle, and a passage two words")
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the most selective LSH (bands, rows) that meets ``recall`` within ``max_hashes``."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.similarity**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def _compute_band_keys(
    shingles: np.ndarray, shingle_counts: np.ndarray, rule: DedupConfig
) -> np.ndarray:
    """Compute one row of LSH band keys per paragraph from the concatenated shingle hashes."""
    n_bands, n_rows = rule.banding()
    multipliers = np.random.default_rng(SEED).integers(
        2**32, size=(n_bands, n_rows), dtype=np.uint32
    )
    offsets = sizes_to_offsets(shingle_counts)[:-1]
    shingles = shingles.astype(np.uint32)
    keys = np.tile(np.arange(n_bands, dtype=np.uint64) << 32, (len(shingle_counts), 1))
    for (band, _), multiplier in np.ndenumerate(multipliers | 1):
        keys[:, band] = combine_hashes(
            keys[:, band], np.minimum.reduceat(shingles * multiplier, offsets)
        )
    return keys


def _split_paragraphs(
    lines: pa.ListArray, line_offsets: np.ndarray, rule: DedupConfig
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Group lines into paragraphs and return their start positions, word counts and texts.

    ``line_offsets`` holds the word offsets of the lines.
    """
    non_blank = np.flatnonzero(np.diff(line_offsets))
    doc_indices = offsets_to_group_ids(lines.offsets.to_numpy())[non_blank]
    is_long = np.diff(line_offsets)[non_blank] >= rule.paragraph_words

    def find_line_ranges(
        is_start: np.ndarray, min_words: int, max_words: float
    ) -> np.ndarray:
        starts = non_blank[is_start]
        ends = non_blank[np.roll(is_start, -1)] + 1
        sizes = line_offsets[ends] - line_offsets[starts]
        return np.stack([starts, ends])[:, (sizes >= min_words) & (sizes <= max_words)]

    follows_blank = run_start_mask(non_blank - np.arange(len(non_blank)))
    is_start = (
        run_start_mask(doc_indices) | follows_blank | is_long | run_start_mask(is_long)
    )
    paragraph_ranges = find_line_ranges(is_start, rule.paragraph_words, math.inf)
    short_text_ranges = find_line_ranges(
        run_start_mask(doc_indices), rule.shingle_words, rule.passage_words - 1
    )
    starts, ends = distinct_pairs(*np.hstack([paragraph_ranges, short_text_ranges]))
    paragraph_lines = lines.values.take(concat_ranges(starts, ends - starts))
    grouped = pa.LargeListArray.from_arrays(
        sizes_to_offsets(ends - starts), paragraph_lines
    )
    texts = pc.binary_join(grouped, pa.scalar("\n", paragraph_lines.type))
    return line_offsets[starts], line_offsets[ends] - line_offsets[starts], texts


def _extract_dedup_units(batch: pa.RecordBatch, rule: DedupConfig) -> pa.RecordBatch:
    """Return a batch's paragraphs with their band keys, then its seeds with size 0 and no keys."""
    lines = pc.split_pattern(batch["text"], "\n")
    word_hashes, line_offsets = hash_words(lines.values)
    doc_offsets = line_offsets[lines.offsets.to_numpy()]

    starts, sizes, paragraphs = _split_paragraphs(lines, line_offsets, rule)
    n_shingles = sizes - rule.shingle_words + 1
    shingles = hash_ngrams(
        word_hashes, concat_ranges(starts, n_shingles), rule.shingle_words
    )
    keys = _compute_band_keys(shingles, n_shingles, rule)

    seed_starts, seed_digests = extract_seeds(
        word_hashes, doc_offsets, rule.passage_words
    )
    starts = np.concatenate([starts, seed_starts])
    sizes = np.concatenate([sizes, np.zeros_like(seed_starts)])
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    key_offsets = np.minimum(
        np.arange(len(starts) + 1, dtype=np.int32) * keys.shape[1], keys.size
    )
    return pa.record_batch(
        {
            "row_key": batch["row_key"].take(doc_indices),
            "start": (starts - doc_offsets[doc_indices]).astype(np.int32),
            "size": sizes.astype(np.int32),
            "digest": np.concatenate([hash_texts(paragraphs), seed_digests]).view(
                np.int64
            ),
            "bands": pa.ListArray.from_arrays(key_offsets, keys.ravel().view(np.int64)),
        }
    )


def _cluster_paragraphs(texts: list[str], rule: DedupConfig) -> np.ndarray:
    """Cluster a cell's paragraphs by exact Jaccard similarity.

    Returns, for each paragraph, the lowest index in its connected component.
    """
    vocabulary, shingle_ids, sizes = {}, [], []
    for text in texts:
        words = text.encode().lower().split()
        shingles = set(zip(*(words[offset:] for offset in range(rule.shingle_words))))
        shingle_ids.extend(
            [vocabulary.setdefault(shingle, len(vocabulary)) for shingle in shingles]
        )
        sizes.append(len(shingles))
    cols = np.array(shingle_ids)
    rows = offsets_to_group_ids(sizes_to_offsets(sizes))
    is_shared = np.bincount(cols) > 1
    rows = rows[is_shared[cols]]
    cols = (np.cumsum(is_shared) - 1)[cols[is_shared[cols]]]

    intersection_sizes = np.zeros((len(texts), len(texts)), np.float32)
    for start in range(0, is_shared.sum(), _SHINGLES_PER_STEP):
        block = np.zeros(
            (len(texts), min(_SHINGLES_PER_STEP, is_shared.sum() - start)), np.float32
        )
        in_block = (cols >= start) & (cols < start + _SHINGLES_PER_STEP)
        block[rows[in_block], cols[in_block] - start] = 1
        intersection_sizes += block @ block.T

    roots = np.arange(len(texts))
    sizes = np.array(sizes)
    for start in range(0, len(texts), 256):
        overlap = intersection_sizes[start : start + 256]
        jaccard = overlap / (sizes[start : start + 256, None] + sizes - overlap)
        left, right = np.nonzero(jaccard >= rule.similarity)
        union_sets(roots, start + left, right)
    return roots


def _build_verified_edges(
    cells: DataFrame, texts: DataFrame, rule: DedupConfig
) -> DataFrame:
    """Build edges between each cell's near-duplicates, fetching text only for LSH candidates."""

    def extract_paragraphs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            *_, paragraph_texts = _split_paragraphs(
                lines, split_words(lines.values, WHITESPACE_SPLIT_TABLE)[1], rule
            )
            yield pa.record_batch(
                {
                    "node": hash_texts(paragraph_texts).view(np.int64),
                    "text": paragraph_texts,
                }
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots = [], []
            for cell in batch["paragraphs"]:
                nodes.append(cell.values.field("node").to_numpy())
                roots.append(
                    nodes[-1][
                        _cluster_paragraphs(cell.values.field("text").to_pylist(), rule)
                    ]
                )
            yield build_star_edges(np.concatenate(nodes), np.concatenate(roots))

    cell = F.xxhash64("nodes").alias("cell")
    node = F.explode("nodes").alias("node")
    cell_nodes = materialize(cells).select(cell, node)
    candidates, _ = split_by_bitmap_filter(
        texts.select("text").mapInArrow(extract_paragraphs, _PARAGRAPH_SCHEMA),
        cell_nodes,
        "node",
    )
    paragraphs = F.collect_list(F.struct("node", "text")).alias("paragraphs")
    paragraphs_by_cell = (
        cell_nodes.join(candidates.distinct(), "node").groupBy("cell").agg(paragraphs)
    )
    return paragraphs_by_cell.mapInArrow(verify_candidates, EDGE_SCHEMA)


def _find_paragraph_components(
    paragraphs: DataFrame, texts: DataFrame, rule: DedupConfig, tile_words: int
) -> DataFrame:
    """Find the connected components of the distinct paragraphs, using digests as node ids."""
    members = (
        paragraphs.select("digest", "size", "bands")
        .distinct()
        .select(
            F.explode("bands").alias("bucket"),
            F.col("digest").alias("node"),
            F.greatest("size", F.lit(_MIN_TILE_WEIGHT)).alias("weight"),
        )
    )
    return bucket_components(
        members, partial(_build_verified_edges, texts=texts, rule=rule), tile_words
    )


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, components: DataFrame
) -> DataFrame:
    """Return all but the first paragraph in each cluster of exact and near-duplicates."""
    exact_duplicates = paragraphs.groupBy("digest").count().filter("count > 1")
    clusters = materialize(
        components.toDF("digest", "cluster")
        .union(components.select("root", "root"))
        .union(exact_duplicates.select("digest", "digest"))
        .groupBy("digest")
        .agg(F.min("cluster").alias("cluster"))
    )
    location = F.struct("row_key", "start")
    candidates, _ = split_by_bitmap_filter(paragraphs.drop("bands"), clusters, "digest")
    clustered = salted_join(candidates, clusters, ["digest"], "inner", row_id=location)
    clustered = stored(clustered, "clustered")
    # Sort a short text after its own paragraphs, so they are not marked as duplicates of it.
    sort_key = F.struct("row_key", F.col("start") + F.col("size"), "size")
    first_occurrences = materialize(
        clustered.groupBy("cluster").agg(F.min_by(location, sort_key).alias("kept"))
    )
    duplicates = (
        salted_join(clustered, first_occurrences, ["cluster"], "inner", row_id=location)
        .filter(location > F.col("kept"))
        .selectExpr("row_key", "start", "start + size AS end", "cluster", "kept")
    )
    return stored(duplicates, "later-paragraphs")


def find_duplicate_spans(
    documents: DataFrame, rule: DedupConfig | None = None, tile_words: int = 65_536
) -> DataFrame:
    """Find every paragraph and passage window that duplicates an earlier one.

    Returns the document's ``row_key``, the word positions ``start`` and ``end`` (exclusive),
    ``cluster``, ``kept`` (the ``row_key`` and ``start`` of the cluster's first occurrence, ordered
    by id and then position) and ``is_paragraph``. A window's first occurrence is chosen outside the
    duplicate paragraphs, so a passage is never removed in favour of a copy that is also removed.
    Exact matches are identified by a 64-bit digest. ``tile_words`` sets how much of a large LSH
    bucket one task processes and affects only performance.
    """
    rule = rule or DedupConfig()

    def extract_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_dedup_units(batch, rule) for batch in split_text_batches(batches)
        )

    texts = select_keyed_texts(documents)
    units = stored(texts.mapInArrow(extract_units, _UNIT_SCHEMA), "paragraphs")
    paragraphs = units.filter("size > 0")
    seeds = units.filter("size = 0").drop("size", "bands")
    duplicates = _find_duplicate_paragraphs(
        paragraphs, _find_paragraph_components(paragraphs, texts, rule, tile_words)
    )
    cleanup_shuffle_files(documents.sparkSession)
    windows = find_duplicate_windows(texts, seeds, duplicates, rule.passage_words)
    return duplicates.withColumn("is_paragraph", F.lit(True)).union(
        windows.select("*", F.lit(False))
    )


def _find_run_bounds(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end (exclusive) indices of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


def _remove_spans(
    text: str, word_spans: pa.StructArray
) -> tuple[str, list[tuple[int, int]], int, int]:
    """Remove the given word spans from a text.

    Returns the remaining text, the removed character spans, the number of removed words and how
    many of those were in paragraph spans. The whitespace before a span is removed with it, unless
    that would merge two lines.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word_starts, word_ends = _find_run_bounds(
        (code_points != ord(" "))
        & ((code_points < ord("\t")) | (code_points > ord("\r")))
    )
    span_starts, span_ends, is_paragraph = (
        field.to_numpy(zero_copy_only=False) for field in word_spans.flatten()
    )
    is_removed = span_coverage_mask(span_starts, span_ends, len(word_starts))
    kept_parts, char_spans, position = [], [], 0
    for run_start, run_end in zip(*_find_run_bounds(is_removed)):
        start = word_ends[run_start - 1] if run_start else 0
        end = word_ends[run_end - 1]
        if (
            run_start == 0
            or "\n" in text[start : word_starts[run_start]]
            and run_end < len(word_starts)
        ):
            start = word_starts[run_start]
            end = word_starts[run_end] if run_end < len(word_starts) else len(text)
        kept_parts.append(text[position:start])
        char_spans.append((start, end))
        position = end
    in_paragraphs = span_coverage_mask(
        span_starts[is_paragraph], span_ends[is_paragraph], len(word_starts)
    )
    return (
        "".join(kept_parts) + text[position:],
        char_spans,
        is_removed.sum(),
        in_paragraphs.sum(),
    )


def remove_duplicate_spans(
    documents: DataFrame, rule: DedupConfig | None = None
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from the documents.

    Returns ``doc_id``, the remaining ``text``, the ``removed`` spans of the original text (code
    points, end exclusive), ``n_removed_words`` and ``n_paragraph_words``, the number of those words
    that were in duplicate paragraphs.

    Every input row produces one output row, and a null text becomes an empty string. Null ids sort
    first. Rows with the same id and text are treated as one document, so they get the same result
    and do not count as duplicates of each other. Long texts are never truncated, other columns are
    ignored, and an empty input returns no rows.
    """

    def rewrite_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            rows = zip(
                batch["text"].to_pylist(), (spans.values for spans in batch["spans"])
            )
            results = (
                _remove_spans(text, spans) if spans else (text, [], 0, 0)
                for text, spans in rows
            )
            texts, removed, n_removed_words, n_paragraph_words = zip(*results)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(texts, pa.string()),
                    "removed": pa.array(removed, _SPAN_TYPE),
                    "n_removed_words": pa.array(n_removed_words, pa.int64()),
                    "n_paragraph_words": pa.array(n_paragraph_words, pa.int64()),
                }
            )

    spans = F.collect_set(F.struct("start", "end", "is_paragraph")).alias("spans")
    spans_by_doc = stored(
        find_duplicate_spans(documents, rule).groupBy("row_key").agg(spans), "spans"
    )
    cleanup_shuffle_files(documents.sparkSession)
    rows = select_id_and_text(documents).withColumn("row_key", row_key())
    candidates, unchanged = split_by_bitmap_filter(rows, spans_by_doc, "row_key")
    with_spans = candidates.join(spans_by_doc.hint("merge"), "row_key", "left").drop(
        "row_key"
    )
    rewritten = with_spans.mapInArrow(rewrite_texts, _REWRITTEN_SCHEMA)
    return rewritten.union(
        unchanged.select("doc_id", "text", F.array(), F.lit(0), F.lit(0))
    )
