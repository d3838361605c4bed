"""Feature winsorization, imputation and scaling, using statistics from the training rows only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.columns import double_literal, quoted, string_array
from quarterdeck.operators.quantiles import (
    MAX_BUFFERED_SERIES,
    SKETCH_ACCURACY,
    exact_quantiles,
    sample_guided_quantiles,
)
from quarterdeck.runtime import map_concurrently, small_table, repartition_small_scan

# Lower clip bound, imputation value (median) and upper clip bound.
CLIP_QUANTILES = (0.01, 0.5, 0.99)

# At or above this row count, it is faster to estimate the quantile brackets from a sample.
MIN_ROWS_FOR_SAMPLING = 250_000

_VALUES_PER_TASK = 200_000
_HASH_AGG_FALLBACK_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


class FeatureQuantiles(NamedTuple):
    """A feature's non-null count and its ``CLIP_QUANTILES``, which are None if the count is 0."""

    n_values: int = 0
    q01: float | None = None
    q50: float | None = None
    q99: float | None = None


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into one array column."""
    return F.expr(f"array({', '.join(map(quoted, features))})")


def feature_map(features: Sequence[str], values: Column | None = None) -> Column:
    """Map each feature name to its column, or to the matching element of ``values`` if given."""
    values = feature_array(features) if values is None else values
    return F.map_from_arrays(string_array(features), values)


def _replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *[
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        ]
    )


@dataclass(frozen=True)
class FeatureStats:
    """Per-feature clip bounds and medians. Features fitted on no values are left unchanged."""

    spreads: Mapping[str, FeatureQuantiles]

    def _known(self) -> list[tuple[str, FeatureQuantiles]]:
        return [
            (name, quantiles)
            for name, quantiles in self.spreads.items()
            if quantiles.n_values
        ]

    def winsorize(self, df: DataFrame) -> DataFrame:
        """Clip each feature to its bounds, preserving nulls."""
        clip_exprs = {
            name: f"IF({quoted(name)} IS NULL, NULL, least(greatest({quoted(name)}, "
            f"{double_literal(quantiles.q01)}), {double_literal(quantiles.q99)}))"
            for name, quantiles in self._known()
        }
        return _replace_columns(df, clip_exprs)

    def impute_median(self, df: DataFrame) -> DataFrame:
        """Fill the nulls of each feature with its median."""
        impute_exprs = {
            name: f"coalesce({quoted(name)}, {double_literal(quantiles.q50)})"
            for name, quantiles in self._known()
        }
        return _replace_columns(df, impute_exprs)

    def prepare(self, df: DataFrame, clip: bool = True) -> DataFrame:
        """Winsorize the features if ``clip`` is true, then impute nulls with the median."""
        return self.impute_median(self.winsorize(df) if clip else df)

    def model_input(self, df: DataFrame, clip: bool = True) -> DataFrame:
        """Replace the feature columns with a prepared ``features`` array; leftover nulls are 0."""
        # The lambda keeps this out of whole-stage codegen, which would clip and impute all
        # features in a single method too large for the JVM to compile.
        array_sql = f"transform(array({', '.join(map(quoted, self.spreads))}), it -> coalesce(it, 0D))"
        other_cols = [quoted(name) for name in df.columns if name not in self.spreads]
        return self.prepare(df, clip).selectExpr(
            *other_cols, f"{array_sql} AS features"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        rows = [(name, *quantiles) for name, quantiles in self.spreads.items()]
        return small_table(
            spark,
            rows,
            "feature string, n_values long, q01 double, q50 double, q99 double",
        )


def fit_feature_stats(
    panel: DataFrame, features: Sequence[str], row_filters: Sequence[Column]
) -> list[FeatureStats]:
    """Compute exact feature statistics for each filtered subset of a materialized panel.

    Subsets are batched to share the two quantile passes. Each batch is sized to stay within hash
    aggregation, because Spark's sort-based fallback would sort every value.
    """
    spark, n_rows = panel.sparkSession, panel.count()
    batch_size = max(
        1, (int(spark.conf.get(_HASH_AGG_FALLBACK_SETTING)) - 1) // len(features)
    )
    batches = [
        row_filters[i : i + batch_size] for i in range(0, len(row_filters), batch_size)
    ]
    results = map_concurrently(
        spark, partial(_fit_stats_batch, panel, n_rows, features), batches
    )
    return [stats for batch_stats in results for stats in batch_stats]


def _unpivot_to_series(df: DataFrame) -> DataFrame:
    exploded_df = df.selectExpr("start", "posexplode_outer(row) AS (position, value)")
    return exploded_df.selectExpr("start + position AS series", "value")


def _fit_stats_batch(
    panel: DataFrame,
    n_rows: int,
    features: Sequence[str],
    row_filters: Sequence[Column],
) -> list[FeatureStats]:
    offsets = [i * len(features) for i in range(len(row_filters))]
    matched_offsets = F.array(
        *[F.when(cond, offset) for cond, offset in zip(row_filters, offsets)]
    )
    df = panel.select(
        F.explode(matched_offsets).alias("start"), feature_array(features).alias("row")
    )
    df = repartition_small_scan(
        df.filter("start IS NOT NULL"), "row", _VALUES_PER_TASK // len(features)
    )
    if MIN_ROWS_FOR_SAMPLING <= n_rows <= MAX_BUFFERED_SERIES:
        # A larger sample narrows the brackets but costs more to sketch; this fraction is a balance.
        sample_df = df.sample(min(1.0, 4 / n_rows ** (1 / 3)), seed=0)
        by_series = sample_guided_quantiles(
            _unpivot_to_series(df), _unpivot_to_series(sample_df), CLIP_QUANTILES
        )
    else:
        by_series = exact_quantiles(_unpivot_to_series(df), CLIP_QUANTILES)
    quantiles = {
        series: FeatureQuantiles(q.n_values, *q.values)
        for series, q in by_series.items()
    }
    return [
        FeatureStats(
            {
                name: quantiles.get(i, FeatureQuantiles())
                for i, name in enumerate(features, offset)
            }
        )
        for offset in offsets
    ]


def estimate_feature_stats(df: DataFrame, features: Sequence[str]) -> FeatureStats:
    """Approximate the feature statistics in a single pass, with a rank error of at most 0.1%."""
    values_df = df.select(
        F.posexplode(feature_array(features)).alias("position", "value")
    )
    sketch = F.percentile_approx("value", list(CLIP_QUANTILES), SKETCH_ACCURACY)
    sketch_rows = values_df.groupBy("position").agg(F.count("value"), sketch).collect()
    by_position = {
        i: FeatureQuantiles(n_values, *(quantiles or ()))
        for i, n_values, quantiles in sketch_rows
    }
    return FeatureStats(
        {
            name: by_position.get(i, FeatureQuantiles())
            for i, name in enumerate(features)
        }
    )


@dataclass(frozen=True)
class FeatureScaler:
    """Standard scaler holding the mean and scale of each element of the ``features`` array."""

    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, n_features: int) -> FeatureScaler:
        """Fit the mean and population standard deviation. Constant features get a scale of 1."""
        stats_df = (
            df.selectExpr("posexplode_outer(features) AS (position, value)")
            .groupBy("position")
            .agg(F.min("value"), F.max("value"), F.avg("value"), F.stddev_pop("value"))
        )
        means = [0.0] * n_features
        scales = [1.0] * n_features
        for position, min_value, max_value, mean, stddev in stats_df.collect():
            is_constant = min_value == max_value or stddev == 0
            means[position], scales[position] = (
                (min_value, 1.0) if is_constant else (mean, stddev)
            )
        return cls(means, scales)

    def standardize(self, df: DataFrame) -> DataFrame:
        """Centre and scale the ``features`` array."""
        scaled_exprs = [
            f"(features[{i}] - {double_literal(mean)}) / {double_literal(scale)}"
            for i, (mean, scale) in enumerate(zip(self.means, self.scales))
        ]
        return df.withColumn("features", F.expr(f"array({', '.join(scaled_exprs)})"))
