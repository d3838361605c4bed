"""Test MaxScore top-k search against brute-force scoring and check that it prunes postings."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterdeck.llm import max_score, queries
from quarterdeck.llm.statements import NEAREST_VECTORS_SQL
from tests.comparing import assert_matches_sql
from tests.llm.texts import VOCABULARY, to_multiset
from tests.llm.vectors import write_embeddings

SCHEMA = "vec_id long, vector map<string, int>"


def reference_top_k(candidates, query_rows, k, exclude_self=True):
    scores = {}
    for query_id, query in query_rows:
        for vec_id, vector in candidates:
            if None in (query_id, query, vec_id, vector) or (
                exclude_self and vec_id == query_id
            ):
                continue
            score = sum(
                (weight or 0) * (vector.get(term) or 0)
                for term, weight in query.items()
            )
            query_scores = scores.setdefault(query_id, {})
            query_scores[vec_id] = max(score, query_scores.get(vec_id, score))
    return [
        (query_id, rank, vec_id, query_scores[vec_id])
        for query_id, query_scores in scores.items()
        for rank, vec_id in enumerate(
            sorted(query_scores, key=lambda x: (-query_scores[x], x))[:k], 1
        )
    ]


def to_arrow_table(rows):
    list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
            "terms": pa.array([list(vector) for _, vector in rows], list_type),
            "weights": pa.array(
                [list(vector.values()) for _, vector in rows], list_type
            ),
        }
    )


def make_word_vectors(n_rows):
    """Generate TF-IDF-like vectors with low weights for common terms and high weights for rare ones."""
    rng, ranks = random.Random(n_rows), range(1, 301)
    samples = (
        rng.choices(ranks, [1 / rank for rank in ranks], k=12) for _ in range(n_rows)
    )
    return [
        {rank: rng.randint(1, 3) * rank.bit_length() for rank in sample}
        for sample in samples
    ]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.integers(),
    st.integers(1, 9),
    st.integers(-4, 0),
    st.integers(0, 4),
    st.floats(0, 1),
)
def test_shard_search_matches_brute_force_for_any_signs_and_density(
    seed, k, low, high, density
):
    rng = random.Random(seed)
    rows = [
        (
            rng.randrange(-20, 400),
            {
                term: rng.randint(low, high)
                for term in range(8)
                if rng.random() <= density
            },
        )
        for _ in range(rng.choice([0, 3, 129, 300]))
    ]
    query_rows = list(dict(rows[:6]).items())
    actual = max_score.search_shard(
        to_arrow_table(rows), to_arrow_table(query_rows), k, skip_own=True
    )
    expected = [
        (query_id, *hit) for query_id, _, *hit in reference_top_k(rows, query_rows, k)
    ]
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected


@pytest.fixture
def n_read(monkeypatch):
    """Count the postings that queries traverse and probe during a test."""
    counts = Counter()

    class CountingSegment(max_score.Segment):
        def traverse(self, terms, n_queries):
            counts["traversed"] += self._lengths[terms.lists].sum()
            return super().traverse(terms, n_queries)

        def probe(self, lists, rows):
            counts["probed"] += len(rows)
            return super().probe(lists, rows)

    monkeypatch.setattr(max_score, "Segment", CountingSegment)
    return counts


@pytest.mark.parametrize("scale", [32, 2**22])
def test_dense_search_is_exact_over_many_steps_with_few_probes(n_read, scale):
    matrix = np.floor(np.random.default_rng(3).normal(size=(6_000, 48)) * scale).astype(
        np.int64
    )
    matrix[2_000:4_000] = matrix[50]
    rows = [
        (vec_id, dict(enumerate(vector)))
        for vec_id, vector in enumerate(matrix.tolist())
    ]
    actual = max_score.search_shard(
        to_arrow_table(rows), to_arrow_table(rows[::25]), 5, skip_own=False
    )
    dot_products = matrix[::25] @ matrix.T
    top_ids = np.argsort(-dot_products, axis=1, kind="stable")[:, :5]
    assert actual["vec_id"].to_pylist() == top_ids.ravel().tolist()
    assert (
        actual["score"].to_pylist()
        == np.take_along_axis(dot_products, top_ids, 1).ravel().tolist()
    )
    n_non_essential = dot_products.size * matrix.shape[1] - n_read["traversed"]
    assert 0 < n_read["probed"] < n_non_essential / 4


def test_prunes_most_postings_of_common_terms(n_read):
    rows = list(enumerate(make_word_vectors(10_000)))
    actual = max_score.search_shard(
        to_arrow_table(rows), to_arrow_table(rows[:10]), 5, skip_own=True
    )
    assert actual["vec_id"].to_pylist() == [
        row[2] for row in reference_top_k(rows, rows[:10], 5)
    ]
    n_postings = sum(
        len(query.keys() & vector.keys())
        for _, query in rows[:10]
        for _, vector in rows
    )
    assert n_read.total() < n_postings / 3


@pytest.mark.parametrize("skip_own", [True, False])
def test_top_k_across_shards_and_blocks_with_edge_cases_and_many_duplicates(
    table, skip_own
):
    vectors = [
        {VOCABULARY[n]: weight for n, weight in vector.items()}
        for vector in make_word_vectors(400)
    ]
    rows = [*enumerate(vectors), *((vec_id, vectors[7]) for vec_id in range(400, 600))]
    edge_cases = [
        (None, vectors[0]),
        (-1, None),
        (-2, {}),
        (-3, {"kakaka": None, "": -2}),
    ]
    edge_cases += [
        (7, vectors[7]),
        (7, vectors[8]),
        (2**40, dict.fromkeys(map(str, range(20_000)), 1)),
    ]

    def with_conflicting_columns(input_rows):
        conflicting = dict.fromkeys(
            ["score", "rank", "terms", "weights", "shard"], F.lit("extra")
        )
        return table(input_rows, SCHEMA).withColumns(conflicting)

    actual = max_score.top_k(
        with_conflicting_columns(rows + edge_cases),
        with_conflicting_columns(rows[::25] + edge_cases),
        k=4,
        skip_own=skip_own,
        postings_per_shard=7_000,
        postings_per_block=7_000,
    )
    assert to_multiset(actual) == to_multiset(
        reference_top_k(rows + edge_cases, rows[::25] + edge_cases, 4, skip_own)
    )


def test_empty_tables_and_fewer_than_k_candidates(table):
    empty_df = table([], SCHEMA)
    two_row_df = table([(1, {"a": 2}), (2, {"a": -3})], SCHEMA)
    assert (
        max_score.top_k(empty_df, two_row_df, 5).isEmpty()
        and max_score.top_k(two_row_df, empty_df, 5).isEmpty()
    )
    assert to_multiset(max_score.top_k(two_row_df, two_row_df, 5)) == to_multiset(
        [(1, 1, 2, -6), (2, 1, 1, -6)]
    )


def test_raises_when_scores_could_overflow():
    huge_vectors = to_arrow_table([(1, {0: 2**32}), (2, {0: 2**32})])
    with pytest.raises(OverflowError):
        max_score.search_shard(huge_vectors, huge_vectors, 1, skip_own=True)


def test_nearest_vectors_query_matches_sql(spark, medium_data):
    actual = queries.nearest_vectors(spark, medium_data)
    assert_matches_sql(actual, NEAREST_VECTORS_SQL, medium_data)


def test_nearest_vectors_query_excludes_non_finite_vectors(spark, tmp_path):
    rows = list(
        enumerate(np.random.default_rng(1).normal(size=(60, 3)).round(1).tolist())
    )
    rows += [
        (100, None),
        (150, [9, None, 9]),
        (200, [9, math.nan, 9]),
        (250, [9, -math.inf, 9]),
    ]
    data_dir = write_embeddings(
        tmp_path, [*rows, (-50, [0, 0, 0]), (300, []), (350, [-0.001])]
    )
    actual = queries.nearest_vectors(spark, data_dir).toArrow()
    assert set(actual["query_id"].to_pylist()) == {-50, 0, 50, 300, 350}
    assert_matches_sql(actual, NEAREST_VECTORS_SQL, data_dir)
