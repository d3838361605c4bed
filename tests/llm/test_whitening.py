"""Test whitening against a singular value decomposition of all rows, including duplicates."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterdeck.llm import queries
from quarterdeck.llm.whitening import Whitener, whiten
from tests import by_hand
from tests.llm.texts import to_multiset
from tests.llm.vectors import write_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def reference_whitening(train_vectors, vectors, n_components):
    """Fit on ``train_vectors`` and return the whitened ``vectors`` and explained variance ratios."""
    mean = np.mean(train_vectors, axis=0)
    _, stddevs, axes = np.linalg.svd(
        (train_vectors - mean) / math.sqrt(len(train_vectors)), full_matrices=False
    )
    components = (vectors - mean) @ axes[:n_components].T / stddevs[:n_components]
    return components, (stddevs**2 / np.sum(stddevs**2))[:n_components]


def assert_allclose_up_to_sign(actual, expected):
    signs = np.sign(np.sum(actual * expected, axis=0))
    np.testing.assert_allclose(actual * signs, expected, atol=1e-6)


@pytest.mark.parametrize("count_copies", [True, False])
def test_matches_svd_with_skewed_duplicates_and_large_mean(
    table, as_if_large, count_copies
):
    rng = np.random.default_rng(3)
    distinct = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 1e7
    vectors = np.vstack([distinct, distinct[:20], np.tile(distinct[-1], (110, 1))])
    result = whiten(table(enumerate(vectors.tolist()), SCHEMA), 4, count_copies)
    rows = sorted(result.rows.collect())
    expected, variance_ratios = reference_whitening(
        vectors if count_copies else distinct, vectors, 4
    )
    assert_allclose_up_to_sign(np.array([row.whitened for row in rows]), expected)
    np.testing.assert_allclose(result.whitener.explained, variance_ratios)
    assert [rows[n].n_copies for n in (0, 20, -1)] == [2, 1, 111]
    assert result.identity_error() < 1e-9


def test_handles_invalid_vectors_tied_variances_and_column_name_collisions(table):
    valid_rows = [(1, [1.0, 0.0, 5.0]), (None, [-1.0, 0.0, 5.0]), (3, [0.0, 1.0, 5.0])]
    valid_rows = [*valid_rows, (3, [-0.0, -1.0, 5.0])] * 2
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 5.0],
        [math.nan, 0.0, 5.0],
        [math.inf, 0.0, 5.0],
    ]
    colliding_columns = dict.fromkeys(
        ["whitened", "weight", "n_copies", "vector_key"], F.lit("extra")
    )
    result = whiten(
        table([*valid_rows, *enumerate(invalid_vectors, 10)], SCHEMA).withColumns(
            colliding_columns
        )
    )
    rows = result.rows.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(valid_rows)
    components = np.array([row.whitened for row in rows])
    np.testing.assert_allclose(
        components.T @ components / len(rows), np.eye(2), atol=1e-12
    )

    unseen_df = table([(9, [3.0, 4.0, 0.0])], SCHEMA).withColumns(colliding_columns)
    assert math.hypot(
        *result.whitener.transform(unseen_df).first().whitened
    ) == pytest.approx(50**0.5)


def test_loaded_whitener_transforms_new_rows_and_reports_drift(spark, table, tmp_path):
    rng = np.random.default_rng(5)
    train_vectors = rng.normal(size=(90, 4)) @ rng.normal(size=(4, 4))
    whiten(table(enumerate(train_vectors.tolist()), SCHEMA), 3).whitener.save(
        spark, f"{tmp_path}/model"
    )
    whitener = Whitener.load(spark, f"{tmp_path}/model")

    new_vectors = np.tile(2 * train_vectors, (2, 1))
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0, None, 0.0, 0.0],
        [math.nan, 0.0, 0.0, 0.0],
    ]
    result = whitener.apply(
        table(enumerate([*new_vectors.tolist(), *invalid_vectors]), SCHEMA)
    )
    expected, variance_ratios = reference_whitening(train_vectors, new_vectors, 3)
    actual = np.array([row.whitened for row in sorted(result.rows.collect())])
    assert_allclose_up_to_sign(actual, expected)
    np.testing.assert_allclose(whitener.explained, variance_ratios)
    assert result.identity_error() == pytest.approx(2**2 - 1)

    empty_result = whitener.apply(table(enumerate(invalid_vectors), SCHEMA))
    assert empty_result.rows.isEmpty() and empty_result.identity_error() == 0


@pytest.mark.parametrize("rows", [[], [(1, [2**60 + 1, 3])]])
def test_whitener_without_components_round_trips_exact_sums(
    spark, table, tmp_path, rows
):
    fitted = whiten(table(rows, "vec_id long, embedding array<long>")).whitener
    fitted.save(spark, f"{tmp_path}/model")
    loaded = Whitener.load(spark, f"{tmp_path}/model")
    assert list(loaded.moments.sums) == [
        value for _, vector in rows for value in vector
    ]
    assert (loaded.moments.weight, loaded.axes.shape) == (len(rows), fitted.axes.shape)


def test_identical_vectors_have_no_components(table):
    result = whiten(table([(n, [0.1, 0.7]) for n in range(3)], SCHEMA))
    assert to_multiset(result.rows.select("vec_id", "whitened")) == to_multiset(
        (n, []) for n in range(3)
    )
    assert result.identity_error() == 0


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.whitened_components(spark, write_embeddings(tmp_path, [])).isEmpty()


def test_whitened_components_report_matches_reference(spark, small_data):
    embeddings = sorted(
        by_hand.select_columns(
            by_hand.read_raw_rows(small_data, "embeddings"), "vec_id embedding"
        )
    )
    x = (
        np.floor(1_024 * np.array([vector for _, vector in embeddings])).astype(int)
        + 100_000
    )
    expected, variance_ratios = reference_whitening(x, x, 8)

    report = queries.whitened_components(spark, small_data).toArrow()
    report = report.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: report[name].to_numpy().reshape(len(x), 8) for name in report.column_names
    }
    assert (actual["vec_id"].T == [vec_id for vec_id, _ in embeddings]).all()
    assert (actual["component"] == np.arange(1, 9)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (
        actual["deviation"].T == np.square(len(x) * x - x.sum(axis=0)).sum(axis=1)
    ).all()
    assert_allclose_up_to_sign(actual["whitened"], expected)
    np.testing.assert_allclose(
        actual["explained"], np.tile(variance_ratios, (len(x), 1))
    )
    assert np.unique(actual["identity_error"]).item() < 1e-9
