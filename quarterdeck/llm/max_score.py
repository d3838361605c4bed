"""Exact top-k search by integer inner product, with MaxScore (Turtle and Flood, 1995).

A vector maps terms to weights: words to impact scores, or embedding dimensions to their values.
Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
processes one shard and one block, building an inverted index one segment at a time. The top-k score
threshold rises with each segment, so progressively fewer posting lists need to be traversed. Each
step is vectorised across queries, and the per-shard results are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.llm.batches import (
    chunk_by_size,
    sizes_to_offsets,
    offsets_to_group_ids,
    lookup_word_ids,
    concat_ranges,
    run_start_mask,
    build_vocabulary,
)
from quarterdeck.llm.corpus import stored
from quarterdeck.runtime import (
    register_pickle_by_value,
    get_shuffle_partitions,
    run_concurrently,
)

register_pickle_by_value(__name__)

_HIT_SCHEMA = "query_id long, vec_id long, score long"
_NO_SCORE = np.iinfo(np.int64).min

# Nothing can be pruned until there is a score threshold, so the first segments are small.
_FIRST_SEGMENT_ROWS = 128
_SEGMENT_GROWTH = 8
_MAX_SEGMENT_ROWS = 8_192

# Number of scores and postings processed at a time, sized to fit in the CPU cache.
_ENTRIES_PER_STEP = 2**18

# A dense posting list (one containing every row) is far cheaper to traverse than to probe for many
# rows. It is probed only if its cumulative upper bound is within the threshold divided by this
# value, so that few rows come close enough to the threshold to need probing.
_FULL_LIST_DIVISOR = 3

# Queries are split into more blocks to increase parallelism, as long as each block is large enough
# to justify indexing the shard again.
_MIN_BLOCK_QUERIES = 16


class QueryTerms(NamedTuple):
    """The terms of several queries, sorted by query and then by ascending upper bound.

    Each term has a posting list id and an upper bound on its contribution to any row's score.
    """

    queries: np.ndarray
    lists: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> QueryTerms:
        """Select terms by indices, boolean mask or slice."""
        return QueryTerms(*(column[indexer] for column in self))

    def of(self, run: slice) -> QueryTerms:
        """Return the terms of the queries in the slice ``run``, with queries reindexed from 0."""
        subset = self.take(slice(*np.searchsorted(self.queries, [run.start, run.stop])))
        return subset._replace(queries=subset.queries - run.start)

    def reach(self) -> np.ndarray:
        """Return the cumulative sum of the term upper bounds within each query."""
        prefix_sums = sizes_to_offsets(self.bounds)
        return (
            prefix_sums[1:] - prefix_sums[np.searchsorted(self.queries, self.queries)]
        )


class Segment:
    """An inverted index over a range of candidates, with each posting list's min and max weight."""

    def __init__(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        """Index the rows delimited by ``offsets`` in the flat term id and weight arrays."""
        term_order = np.argsort(terms[offsets[0] : offsets[-1]], kind="stable")
        terms = terms[offsets[0] + term_order]
        self._n_rows = len(offsets) - 1
        self._starts = np.flatnonzero(run_start_mask(terms))
        self._lengths = np.diff(self._starts, append=len(terms))
        self._rows = offsets_to_group_ids(offsets)[term_order]
        self._weights = weights[offsets[0] + term_order]
        self._keys = (
            offsets_to_group_ids(sizes_to_offsets(self._lengths)) * self._n_rows
            + self._rows
        )
        self._terms = np.append(terms[self._starts], np.iinfo(np.int64).max)
        self._lowest = np.minimum.reduceat(self._weights, self._starts)
        self._highest = np.maximum.reduceat(self._weights, self._starts)

        self._is_full = self._lengths == self._n_rows
        self._place_among_full = np.cumsum(self._is_full) - 1
        dense_weights = self._weights[np.repeat(self._is_full, self._lengths)]
        self._full_lists = dense_weights.reshape(-1, self._n_rows).astype(np.float64)

    def split(
        self,
        thresholds: np.ndarray,
        queries: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[QueryTerms, QueryTerms]:
        """Split query terms into essential and non-essential, given each query's score threshold.

        A query's lowest-bound terms are non-essential if their upper bounds sum to at most its
        threshold: no row can enter the top k on those terms alone.
        """
        list_ids = np.searchsorted(self._terms, terms)
        in_segment = self._terms[list_ids] == terms
        queries = queries[in_segment]
        list_ids = list_ids[in_segment]
        weights = weights[in_segment]
        upper_bounds = np.maximum(
            weights * self._lowest[list_ids], weights * self._highest[list_ids]
        ).clip(0)
        sorted_terms = QueryTerms(queries, list_ids, weights, upper_bounds).take(
            np.lexsort((upper_bounds, queries))
        )
        divisors = np.where(self._is_full[sorted_terms.lists], _FULL_LIST_DIVISOR, 1)
        is_essential = (
            sorted_terms.reach() > thresholds[sorted_terms.queries] // divisors
        )
        return sorted_terms.take(is_essential), sorted_terms.take(~is_essential)

    def steps(self, essential: QueryTerms, n_queries: int) -> Iterator[slice]:
        """Split the queries into chunks whose scores and traversed postings fit in memory."""
        sparse_lengths = (self._lengths * ~self._is_full)[essential.lists]
        sizes = self._n_rows + np.bincount(
            essential.queries, sparse_lengths, n_queries
        ).astype(np.int64)
        return chunk_by_size(sizes, _ENTRIES_PER_STEP)

    def rows_above(
        self, thresholds: np.ndarray, essential: QueryTerms, non_essential: QueryTerms
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, row and inner product of each pair that exceeds the query's threshold.

        Only the essential lists are traversed. Each row's score initially includes the upper bounds
        of the non-essential terms. Their lists are then probed in descending order of upper bound,
        and a row is pruned as soon as it can no longer exceed the threshold.
        """
        n_non_essential = np.bincount(non_essential.queries, minlength=len(thresholds))
        bound_sums = np.bincount(
            non_essential.queries, non_essential.bounds, len(thresholds)
        ).astype(np.int64)
        partial_scores = self.traverse(essential, len(thresholds))
        end_offsets = np.cumsum(n_non_essential)
        flat_indices = np.flatnonzero(
            partial_scores > (thresholds - bound_sums).astype(np.float64)[:, None]
        )
        queries, rows = np.divmod(flat_indices, self._n_rows)
        scores = (
            partial_scores.ravel()[flat_indices].astype(np.int64) + bound_sums[queries]
        )
        for n_probed in range(n_non_essential.max()):
            pending = np.flatnonzero(n_non_essential[queries] > n_probed)
            if len(pending) == 0:
                break
            next_terms = non_essential.take(
                end_offsets[queries[pending]] - 1 - n_probed
            )
            scores[pending] += (
                next_terms.weights * self.probe(next_terms.lists, rows[pending])
                - next_terms.bounds
            )
            competitive = np.flatnonzero(scores > thresholds[queries])
            queries = queries[competitive]
            rows = rows[competitive]
            scores = scores[competitive]
        return queries, rows, scores

    def traverse(self, terms: QueryTerms, n_queries: int) -> np.ndarray:
        """Compute the query-by-row score matrix for ``terms``, represented exactly in float64."""
        is_dense = self._is_full[terms.lists]
        dense_terms = terms.take(is_dense)
        sparse_terms = terms.take(~is_dense)
        weights = np.zeros((n_queries, len(self._full_lists)))
        weights[dense_terms.queries, self._place_among_full[dense_terms.lists]] = (
            dense_terms.weights
        )
        scores = weights @ self._full_lists

        lengths = self._lengths[sparse_terms.lists]
        postings = concat_ranges(self._starts[sparse_terms.lists], lengths)
        flat_indices = (
            np.repeat(sparse_terms.queries * self._n_rows, lengths)
            + self._rows[postings]
        )
        products = (
            np.repeat(sparse_terms.weights.astype(np.float64), lengths)
            * self._weights[postings]
        )
        np.add.at(scores.ravel(), flat_indices, products)
        return scores

    def probe(self, list_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Look up the weight for each (posting list, row) pair, or 0 if the row is not in the list."""
        keys = list_ids * self._n_rows + rows
        positions = self._starts[list_ids] + rows
        is_sparse = ~self._is_full[list_ids]
        positions[is_sparse] = np.searchsorted(self._keys[:-1], keys[is_sparse])
        return self._weights[positions] * (self._keys[positions] == keys)


class _TopKAccumulator:
    """Tracks each query's top ``k`` ids. Ids arrive in ascending order, so the earlier wins ties."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.ids = np.zeros((n_queries, k), np.int64)
        self.scores = np.full((n_queries, k), _NO_SCORE)

    def scores_to_beat(self) -> np.ndarray:
        return self.scores[:, -1].copy()

    def admit(
        self, run: slice, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        filled_slots = np.nonzero(self.scores[run] > _NO_SCORE)
        queries = np.append(filled_slots[0], queries)
        ids = np.append(self.ids[run][filled_slots], ids)
        scores = np.append(self.scores[run][filled_slots], scores)
        id_order = np.lexsort((-scores, ids, queries))
        best_per_id = id_order[
            run_start_mask(queries[id_order]) | run_start_mask(ids[id_order])
        ]
        order = best_per_id[np.lexsort((-scores[best_per_id], queries[best_per_id]))]
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        in_top_k = ranks < self.ids.shape[1]
        slots = run.start + queries[order[in_top_k]], ranks[in_top_k]
        self.ids[slots], self.scores[slots] = (
            ids[order[in_top_k]],
            scores[order[in_top_k]],
        )


def _iter_segment_ranges(n_rows: int) -> Iterator[tuple[int, int]]:
    start, size = 0, _FIRST_SEGMENT_ROWS
    while start < n_rows:
        yield start, min(start + size, n_rows)
        start = start + size
        size = min(size * _SEGMENT_GROWTH, _MAX_SEGMENT_ROWS)


def _flatten_vectors(vectors: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the row offsets and the flattened terms and weights."""
    terms, weights = (vectors[name].combine_chunks() for name in ("terms", "weights"))
    offsets = sizes_to_offsets(terms.value_lengths().to_numpy())
    return offsets, terms.flatten(), weights.flatten().fill_null(0).to_numpy()


def _longest(offsets: np.ndarray, weights: np.ndarray) -> float:
    """Return the maximum L2 norm across rows."""
    return math.sqrt(
        np.bincount(offsets_to_group_ids(offsets), np.square(weights, dtype=float)).max(
            initial=0
        )
    )


def search_shard(shard: pa.Table, block: pa.Table, k: int, skip_own: bool) -> pa.Table:
    """Return the top ``k`` candidates in ``shard`` for each query in ``block``.

    Both tables have ``vec_id``, ``terms`` and ``weights`` columns.
    """
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    offsets, terms, weights = _flatten_vectors(shard)
    query_offsets, query_terms, query_weights = _flatten_vectors(block)
    if _longest(offsets, weights) * _longest(query_offsets, query_weights) >= 2**53:
        raise OverflowError(
            "the weights are too large for exact 64-bit scores; scale them down"
        )
    vocabulary, terms = build_vocabulary(terms)
    encoded_queries = (
        offsets_to_group_ids(query_offsets),
        lookup_word_ids(query_terms, vocabulary),
        query_weights,
    )

    accumulator = _TopKAccumulator(len(query_ids), min(k, len(ids)))
    for start, stop in _iter_segment_ranges(len(ids)):
        segment = Segment(offsets[start : stop + 1], terms, weights)
        thresholds = accumulator.scores_to_beat()
        essential, non_essential = segment.split(thresholds, *encoded_queries)
        for chunk in segment.steps(essential, len(query_ids)):
            chunk_terms = essential.of(chunk), non_essential.of(chunk)
            queries, rows, scores = segment.rows_above(thresholds[chunk], *chunk_terms)
            hit_ids = ids[start + rows]
            is_eligible = (hit_ids != query_ids[chunk][queries]) | (not skip_own)
            accumulator.admit(
                chunk, queries[is_eligible], hit_ids[is_eligible], scores[is_eligible]
            )
    filled_slots = np.nonzero(accumulator.scores > _NO_SCORE)
    hits = [
        query_ids[filled_slots[0]],
        accumulator.ids[filled_slots],
        accumulator.scores[filled_slots],
    ]
    return pa.table(hits, names=["query_id", "vec_id", "score"])


def embeddings_to_term_vectors(embeddings: DataFrame) -> DataFrame:
    """Convert each integer ``embedding`` to a term vector keyed by dimension index."""
    dimensions = F.transform("embedding", lambda _, dimension: dimension)
    return embeddings.select(
        "vec_id", F.map_from_arrays(dimensions, "embedding").alias("vector")
    )


def _materialize_distinct_vectors(
    vectors: DataFrame, name: str
) -> tuple[DataFrame, int, int]:
    """Materialize the distinct non-null rows and return them, their count and size in postings."""
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.map_keys("vector").alias("terms"),
        F.map_values("vector").cast("array<long>").alias("weights"),
    )
    df = stored(df.dropna().distinct(), name)
    n_rows, n_terms = df.select(F.count("*"), F.sum(F.size("terms"))).first()
    return df, n_rows, n_rows + (n_terms or 0)


def _share(n_partitions: int) -> Column:
    """Return a partition id, hashing the whole row so repeated vectors or ids do not cause skew."""
    return F.pmod(F.xxhash64("vec_id", "terms", "weights"), F.lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1).cast("long")))


def top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    postings_per_shard: int = 2**20,
    postings_per_block: int = 2**20,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs have ``vec_id`` and ``vector``, a map from terms of any single type to signed
    integer weights. The output has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties
    are broken by the smaller id. With ``skip_own``, a candidate with the same id as the query is
    excluded. ``postings_per_shard`` and ``postings_per_block`` bound memory use per task and do not
    affect the results.

    Rows with a null id or vector are dropped. Missing terms and null weights count as 0, so an
    empty vector scores 0 against any other. Rows that share an id are treated as one item, with the
    maximum score of those rows. Other columns are ignored, and the result is empty if either input
    is empty. The search fails if the product of a query's and a candidate's L2 norms is 2**53 or
    more, since the score bounds could overflow.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    (candidates, _, n_postings), (queries, n_queries, n_query_postings) = (
        run_concurrently(
            spark,
            lambda: _materialize_distinct_vectors(candidates, "candidates"),
            lambda: _materialize_distinct_vectors(queries, "queries"),
        )
    )
    n_shards = max(1, math.ceil(n_postings / postings_per_shard))
    n_parallel_blocks = min(
        get_shuffle_partitions(spark) // n_shards, n_queries // _MIN_BLOCK_QUERIES
    )
    n_blocks = max(
        1, math.ceil(n_query_postings / postings_per_block), n_parallel_blocks
    )

    def group_by_shard_and_block(df: DataFrame, shard: Column, block: Column):
        keyed_df = df.select("*", shard.alias("shard"), block.alias("block"))
        # Set the partition count, or AQE would coalesce these small but compute-heavy partitions.
        n_tasks = min(4 * n_shards * n_blocks, 16 * get_shuffle_partitions(spark))
        return keyed_df.repartition(n_tasks, "shard", "block").groupBy("shard", "block")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return search_shard(shard, block, k, skip_own)

    shards = group_by_shard_and_block(
        candidates, _share(n_shards), _explode_partition_ids(n_blocks)
    )
    blocks = group_by_shard_and_block(
        queries, _explode_partition_ids(n_shards), _share(n_blocks)
    )
    hits_df = shards.cogroup(blocks).applyInArrow(search, _HIT_SCHEMA)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits_df.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
