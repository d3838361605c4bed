"""Tests that clip bounds and medians stay exact under sampling and batching optimizations."""

import math
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterdeck.operators import preparation, quantiles
from quarterdeck.operators.preparation import CLIP_QUANTILES, fit_feature_stats
from quarterdeck.runtime import materialize


def test_large_panel_stats_are_exact_without_full_quantile_sketch(table):
    rng = np.random.default_rng(3)
    n_rows = preparation.MIN_ROWS_FOR_SAMPLING
    columns = [rng.standard_cauchy(n_rows), rng.integers(0, 3, n_rows).astype(float)]
    sparse_column = [1.0, 4.0, *[None] * (n_rows - 2)]
    panel = materialize(
        table(zip(*columns, sparse_column), "wild double, tied double, rare double")
    )
    with (
        patch.object(preparation, "exact_quantiles", side_effect=AssertionError),
        patch.object(quantiles, "exact_quantiles", side_effect=AssertionError),
    ):
        (stats,) = fit_feature_stats(panel, panel.columns, [F.lit(True)])
    for spread, values in zip(
        stats.spreads.values(), [*columns, sparse_column[:2]], strict=True
    ):
        expected = (len(values), *np.quantile(values, CLIP_QUANTILES))
        assert tuple(spread) == pytest.approx(expected, rel=1e-12)


def test_sample_guided_quantiles_are_exact_with_biased_sample(table):
    numbers = np.random.default_rng(4).normal(size=3_000)
    series = [numbers, numbers + 9, numbers - 9, [-9.0, -8.0, *[math.inf] * 3]]
    rows = [
        (i, value) for i, series_values in enumerate(series) for value in series_values
    ]
    df = table([*rows, (0, None), (9, None)], "series int, value double")
    actual = quantiles.sample_guided_quantiles(
        df, df.filter("value < 0"), CLIP_QUANTILES
    )
    assert actual == quantiles.exact_quantiles(df, CLIP_QUANTILES)
    assert actual[0].values == pytest.approx(
        np.quantile(numbers, CLIP_QUANTILES), rel=1e-12
    )


def test_series_batches_stay_below_sort_based_aggregation_threshold(table, configure):
    configure("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "5")
    panel = table([(float(n), -float(n)) for n in range(9)], "up double, down double")
    batch_sizes = []

    def spy_exact_quantiles(values, probabilities):
        result = quantiles.exact_quantiles(values, probabilities)
        batch_sizes.append(len(result))
        return result

    with patch.object(preparation, "exact_quantiles", spy_exact_quantiles):
        fitted_stats = fit_feature_stats(
            panel, panel.columns, [F.col("up") <= n for n in (2, 4, 8)]
        )
    medians = [
        [spread.q50 for spread in stats.spreads.values()] for stats in fitted_stats
    ]
    assert medians == [[1, -1], [2, -2], [4, -4]]
    assert sorted(batch_sizes) == [2, 4]
