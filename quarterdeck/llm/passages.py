"""Find exact duplicate word sequences, regardless of their position within a line.

A window is a fixed-length sequence of words. Comparing all windows would shuffle one row per word,
so each window selects a half-length seed from within itself, based only on its content (winnowing,
Schleimer et al., 2003). Adjacent windows usually share a seed, which keeps the number of seeds low.
Identical windows select identical seeds, so only windows whose seed occurs more than once need to
be compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.batches import (
    sizes_to_offsets,
    span_coverage_mask,
    concat_ranges,
    run_start_mask,
    split_text_batches,
)
from quarterdeck.llm.corpus import (
    ROW_KEY_TYPE,
    cleanup_shuffle_files,
    split_by_bitmap_filter,
    stored,
)
from quarterdeck.llm.word_hashes import hash_words, combine_hashes, hash_ngrams
from quarterdeck.operators.skew import salted_join
from quarterdeck.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_WINDOW_RUN_SCHEMA = f"row_key {ROW_KEY_TYPE}, first int, seed long, is_intact boolean, digests array<long>"


def _seed_length(window_words: int) -> int:
    return max(math.ceil(window_words / 2), 2)


def _select_window_seeds(
    word_hashes: np.ndarray, doc_offsets: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of every window and of its seed.

    A window's seed is the candidate whose leading bigram has the lowest hash.
    """
    n_candidates = window_words - _seed_length(window_words) + 1
    rolling_min = (
        combine_hashes(combine_hashes(0, word_hashes[:-1]), word_hashes[1:]) << 32
    )
    rolling_min |= np.arange(len(rolling_min), dtype=np.uint64)
    width = 1
    while step := min(width, n_candidates - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    starts = concat_ranges(
        doc_offsets[:-1], np.maximum(np.diff(doc_offsets) - window_words + 1, 0)
    )
    return starts, rolling_min[starts].astype(np.uint32).astype(np.int64)


def extract_seeds(
    word_hashes: np.ndarray, doc_offsets: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and digests of the seeds, given the output of ``hash_words``."""
    _, starts = _select_window_seeds(word_hashes, doc_offsets, window_words)
    starts = starts[run_start_mask(starts)]
    return starts, hash_ngrams(word_hashes, starts, _seed_length(window_words))


def _extract_window_runs(batch: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Extract the windows that select one of their document's ``seeds`` and are not fully removed.

    Each row holds the ``digests`` of consecutive windows with the same seed and ``is_intact`` value.
    A window is intact if none of its words have been removed.
    """
    word_hashes, doc_offsets = hash_words(batch["text"])

    def to_batch_positions(column_name: str) -> np.ndarray:
        offsets = np.repeat(
            doc_offsets[:-1], batch[column_name].value_lengths().to_numpy()
        )
        return batch[column_name].flatten().to_numpy() + offsets

    removed_cumsum = sizes_to_offsets(
        span_coverage_mask(
            to_batch_positions("gone_from"),
            to_batch_positions("gone_to"),
            len(word_hashes),
        )
    )
    starts, seeds = _select_window_seeds(word_hashes, doc_offsets, window_words)
    n_removed = removed_cumsum[starts + window_words] - removed_cumsum[starts]
    is_candidate = np.isin(seeds, to_batch_positions("seeds"), kind="table") & (
        n_removed < window_words
    )
    starts = starts[is_candidate]
    seeds = seeds[is_candidate]
    is_intact = n_removed[is_candidate] == 0

    follows_gap = run_start_mask(starts - np.arange(len(starts)))
    run_starts = np.flatnonzero(
        follows_gap | run_start_mask(seeds) | run_start_mask(is_intact)
    )
    doc_indices = np.searchsorted(doc_offsets, starts[run_starts], "right") - 1
    digests = hash_ngrams(word_hashes, starts, window_words).view(np.int64)
    return pa.record_batch(
        {
            "row_key": batch["row_key"].take(doc_indices),
            "first": (starts[run_starts] - doc_offsets[doc_indices]).astype(np.int32),
            "seed": hash_ngrams(
                word_hashes, seeds[run_starts], _seed_length(window_words)
            ).view(np.int64),
            "is_intact": is_intact[run_starts],
            "digests": pa.ListArray.from_arrays(
                np.append(run_starts, len(starts)), digests
            ),
        }
    )


def _find_candidate_documents(seeds: DataFrame, removed_spans: DataFrame) -> DataFrame:
    """Return each document that has duplicate seeds, with their positions and its removed spans."""
    duplicate_digests = stored(
        seeds.groupBy("digest").count().filter("count > 1").drop("count"), "seeds"
    )
    candidate_seeds, _ = split_by_bitmap_filter(seeds, duplicate_digests, "digest")
    location = F.struct("row_key", "start")
    duplicate_seeds = salted_join(
        candidate_seeds, duplicate_digests, ["digest"], "left_semi", row_id=location
    )
    seeds_and_spans = duplicate_seeds.select("row_key", "start").unionByName(
        removed_spans, allowMissingColumns=True
    )
    by_document = seeds_and_spans.groupBy("row_key").agg(
        F.collect_set(F.when(F.isnull("end"), F.col("start"))).alias("seeds"),
        F.collect_set(F.when(F.isnotnull("end"), F.struct("start", "end"))).alias(
            "gone"
        ),
    )
    candidate_docs = by_document.filter(F.size("seeds") > 0).selectExpr(
        "row_key", "seeds", "gone.start AS gone_from", "gone.end AS gone_to"
    )
    return stored(candidate_docs, "leads")


def _materialize_window_runs(
    texts: DataFrame, candidate_docs: DataFrame, window_words: int
) -> DataFrame:
    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_window_runs(batch, window_words)
            for batch in split_text_batches(batches)
        )

    candidate_texts, _ = split_by_bitmap_filter(texts, candidate_docs, "row_key")
    # Use a sort-merge join to prevent a broadcast: candidate_docs is far larger in memory than on disk.
    joined = candidate_texts.join(candidate_docs.hint("merge"), "row_key")
    return stored(joined.mapInArrow(extract_runs, _WINDOW_RUN_SCHEMA), "stretches")


def _find_candidate_windows(window_runs: DataFrame) -> DataFrame:
    """Return the windows whose seed is still duplicated after excluding fully removed windows."""
    seed_stats = window_runs.groupBy("seed").agg(
        F.expr("count(*) > 1 AND bool_or(is_intact) AS repeats")
    )
    candidate_runs, _ = split_by_bitmap_filter(
        window_runs, seed_stats.filter("repeats"), "seed"
    )
    windows = candidate_runs.select(
        "*", F.posexplode("digests").alias("offset", "cluster")
    )
    return windows.selectExpr(
        "row_key", "first + offset AS start", "cluster", "is_intact"
    )


def find_duplicate_windows(
    texts: DataFrame, seeds: DataFrame, removed_spans: DataFrame, window_words: int
) -> DataFrame:
    """Find every window that duplicates an earlier one lying entirely outside ``removed_spans``.

    ``seeds`` has the ``row_key``, ``start`` and ``digest`` of every seed that ``extract_seeds``
    finds in ``texts``. ``removed_spans`` has ``row_key``, ``start`` and ``end``.

    Returns ``row_key``, ``start``, ``end``, the window's digest as ``cluster``, and the location of
    the retained occurrence as ``kept``. Windows that are already fully removed are omitted.
    """
    candidate_docs = _find_candidate_documents(
        seeds, removed_spans.select("row_key", "start", "end")
    )
    cleanup_shuffle_files(texts.sparkSession)
    windows = _find_candidate_windows(
        _materialize_window_runs(texts, candidate_docs, window_words)
    )
    cleanup_shuffle_files(texts.sparkSession)

    location = F.struct("row_key", "start")
    aggregations = F.min(F.when(F.col("is_intact"), location)).alias("kept"), F.count(
        "*"
    ).alias("size")
    first_occurrences = (
        windows.groupBy("cluster")
        .agg(*aggregations)
        .filter("size > 1 AND kept IS NOT NULL")
    )
    first_occurrences = stored(first_occurrences.drop("size"), "first-windows")
    candidates, _ = split_by_bitmap_filter(
        windows.drop("is_intact"), first_occurrences, "cluster"
    )
    return (
        salted_join(
            candidates, first_occurrences, ["cluster"], "inner", row_id=location
        )
        .filter(location > F.col("kept"))
        .select(
            "row_key",
            "start",
            (F.col("start") + window_words).alias("end"),
            "cluster",
            "kept",
        )
    )
