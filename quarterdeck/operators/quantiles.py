"""Compute exact quantiles of many series without sorting or collecting their values.

The first pass sketches each series and finds, for every requested quantile, a narrow bracket
guaranteed to contain it. The second pass snaps each value outside the brackets to a bracket bound.
This preserves ordering, so the quantiles are unchanged, but nearly all values become duplicates
that partial aggregation collapses before the shuffle.

The sketch is the expensive pass. Large series can estimate their brackets from a sample instead,
in which case the second pass uses its counts to verify that each quantile is inside its bracket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.columns import double_array_sql, double_literal
from quarterdeck.operators.ordering import with_running_sums
from quarterdeck.runtime import materialize, small_table

# The sketch's rank error is at most 1 / accuracy; brackets extend three times that on each side.
SKETCH_ACCURACY = 2_000
_BRACKET_HALF_WIDTH = 3 / SKETCH_ACCURACY

# Maximum series size for which the values inside the brackets fit in one aggregation buffer.
MAX_BUFFERED_SERIES = 10_000_000

# Sample-based brackets are widened by this many standard errors, rounded out to a whole grid step.
_MARGIN_STANDARD_ERRORS = 5
_N_STEPS = 1_000


class Quantiles(NamedTuple):
    """The non-null count of a series and its quantiles, in the requested order."""

    n_values: int
    values: list[float]


def exact_quantiles(
    df: DataFrame,
    probabilities: Sequence[float],
    max_buffered: int = MAX_BUFFERED_SERIES,
) -> dict[int, Quantiles]:
    """Compute linearly interpolated quantiles of ``value`` for each non-empty integer ``series``.

    With n sorted values, quantile p is at the 0-based position (n - 1) * p. ``probabilities``
    must be ascending, and the number of series should be small, like a model's feature count.
    """
    df = df.filter(F.col("value").isNotNull())
    offsets = (-_BRACKET_HALF_WIDTH, _BRACKET_HALF_WIDTH)
    bound_probs = [
        min(1.0, max(0.0, p + offset)) for p in probabilities for offset in offsets
    ]
    sketch = F.percentile_approx("value", bound_probs, SKETCH_ACCURACY)
    sketch_rows = df.groupBy("series").agg(F.count("*"), sketch).collect()
    counts = {series: n_values for series, n_values, _ in sketch_rows}

    brackets_df = small_table(
        df.sparkSession, sketch_rows, "series int, n_values long, edges array<double>"
    )
    # Skip snapping for small series, whose brackets may fall between two adjacent values.
    is_small_sql = f"n_values <= {SKETCH_ACCURACY}"
    snapped_df = df.join(F.broadcast(brackets_df), "series").select(
        "series",
        "n_values",
        _snap_to_brackets(len(probabilities), is_small_sql).alias("value"),
    )
    if max(counts.values(), default=0) <= max_buffered:
        quantiles_df = snapped_df.groupBy("series").agg(
            F.percentile("value", list(probabilities))
        )
    else:
        quantiles_df = _quantiles_from_cumulative_counts(snapped_df, probabilities)
    return {
        series: Quantiles(counts[series], result)
        for series, result in quantiles_df.collect()
    }


def sample_guided_quantiles(
    df: DataFrame, sample_df: DataFrame, probabilities: Sequence[float]
) -> dict[int, Quantiles]:
    """Compute the ``exact_quantiles`` of ``df``, estimating the brackets from ``sample_df``.

    The sample only affects performance: a series whose quantile is not strictly inside its bracket
    is recomputed without it. No series may have more than ``MAX_BUFFERED_SERIES`` values.
    """
    df, sample_df = (
        frame.filter(F.col("value").isNotNull()) for frame in (df, sample_df)
    )
    grid_probs = F.expr(
        double_array_sql(step / _N_STEPS for step in range(_N_STEPS + 1))
    )
    sketch = F.percentile_approx("value", grid_probs, SKETCH_ACCURACY)
    sketch_rows = sample_df.groupBy("series").agg(F.count("*"), sketch).collect()
    bounds = [
        (series, [*_estimate_bracket_bounds(probabilities, *stats)])
        for series, *stats in sketch_rows
    ]
    brackets_df = small_table(
        df.sparkSession, bounds, "series int, edges array<double>"
    )

    def in_bracket_sql(i: int, probability: float) -> str:
        position = f"(sum(copies) - 1) * {double_literal(probability)}"
        n_below = f"sum(IF(value <= edges[{2 * i}], copies, 0))"
        n_above = f"sum(IF(value >= edges[{2 * i + 1}], copies, 0))"
        return f"{n_below} <= floor({position}) AND ceil({position}) < sum(copies) - {n_above}"

    result_rows = (
        df.join(F.broadcast(brackets_df), "series", "left")
        .groupBy(
            "series",
            _snap_to_brackets(len(probabilities), "edges IS NULL").alias("value"),
        )
        .agg(F.count("*").alias("copies"))
        .join(F.broadcast(brackets_df), "series", "left")
        .groupBy("series")
        .agg(
            F.expr(
                " AND ".join(in_bracket_sql(*args) for args in enumerate(probabilities))
            ),
            F.sum("copies"),
            F.percentile("value", list(probabilities), F.col("copies")),
        )
        .collect()
    )
    quantiles = {
        series: Quantiles(*result)
        for series, is_valid, *result in result_rows
        if is_valid
    }
    if retry_series := [series for series, is_valid, *_ in result_rows if not is_valid]:
        quantiles |= exact_quantiles(
            df.filter(F.col("series").isin(retry_series)), probabilities
        )
    return quantiles


def _estimate_bracket_bounds(
    probabilities: Sequence[float], sample_size: int, grid_quantiles: Sequence[float]
) -> Iterator[float]:
    """Yield each bracket's two bounds, just outside the sampled values so that ties fall inside."""
    for p in probabilities:
        margin = 1 / SKETCH_ACCURACY + _MARGIN_STANDARD_ERRORS * math.sqrt(
            p * (1 - p) / sample_size
        )
        low = math.floor((p - margin) * _N_STEPS)
        high = math.ceil((p + margin) * _N_STEPS)
        yield math.nextafter(grid_quantiles[low], -math.inf) if low > 0 else -math.inf
        yield (
            math.nextafter(grid_quantiles[high], math.inf)
            if high < _N_STEPS
            else math.inf
        )


def _snap_to_brackets(n_brackets: int, skip_condition: str) -> Column:
    """Snap values outside the brackets up to the next lower bound, or down to the last upper bound.

    ``skip_condition`` is a SQL predicate matching the series whose values must be left unchanged.
    """
    bracket_cases = " ".join(
        f"WHEN value <= edges[{2 * i + 1}] THEN greatest(value, edges[{2 * i}])"
        for i in range(n_brackets)
    )
    skip_case = f"WHEN {skip_condition} THEN value"
    return F.expr(
        f"CASE {skip_case} {bracket_cases} ELSE edges[{2 * n_brackets - 1}] END"
    )


def _quantiles_from_cumulative_counts(
    df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Compute quantiles from cumulative counts of the distinct values, distributed across tasks."""
    counts_df = df.groupBy("series", "n_values", "value").agg(
        F.count("*").alias("copies")
    )
    cumulative_df = with_running_sums(
        materialize(counts_df), ["series"], ["value"], {"through": "copies"}
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("through") > position, F.col("value")))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("n_values") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    quantiles = F.array(
        *[interpolate_quantile(probability) for probability in probabilities]
    )
    return cumulative_df.groupBy("series", "n_values").agg(quantiles).drop("n_values")
