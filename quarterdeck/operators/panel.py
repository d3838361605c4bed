"""Build the ticker-by-quarter panel of model features.

Filings determine which rows exist. A ticker has at most one row per calendar quarter, so window
partitions stay small however skewed the raw data is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.numbers import finite_or_null_sql, relative_change_sql
from quarterdeck.operators.features import (
    ALL_FEATURES,
    BASE_METRICS,
    CHANGE_LAGS,
    LOG_TRANSFORM_METRICS,
    MOMENTUM_LAGS,
    NEWS_METRICS,
    CHANGE_METRICS,
)
from quarterdeck.operators.prices import QUARTER_KEY
from quarterdeck.operators.targets import with_target

# SQL for the derived base metrics. The rest are read from input columns of the same name.
_METRIC_EXPRESSIONS = {
    "PB": "try_divide(last_close * shares_outstanding, assets - liabilities)",
    "PE": "IF(net_income > 0, try_divide(last_close * shares_outstanding, net_income), NULL)",
    "BookValue": "assets - liabilities",
    "CapEx": "coalesce(capex_paid, 0D) + coalesce(capex_unpaid, 0D)",
    "TotalLiabilities": "liabilities",
    "RelativeReturn": "excess_ret",
    "Turnover": "try_divide(sum_volume, shares_outstanding)",
}


def lag_sql(column: str, offset: int) -> str:
    """Return SQL that lags ``column`` by ``offset`` rows per ticker, skipping missing quarters."""
    return f"lag({column}, {offset}) OVER (PARTITION BY ticker ORDER BY quarter)"


def compute_base_metrics(
    fundamentals: DataFrame, bars: DataFrame, news: DataFrame | None = None
) -> DataFrame:
    """Compute the 18 valuation, return, volume and news metrics. ``bars`` needs ``excess_ret``.

    A quarter without prices or without news has nulls for those metrics, not zeros.
    """
    join_keys = list(QUARTER_KEY)
    joined = fundamentals.join(bars, join_keys, "left")
    if news is None:
        joined = joined.withColumns(dict.fromkeys(NEWS_METRICS, F.lit(None)))
    else:
        joined = joined.join(news, join_keys, "left")
    metric_exprs = [
        f"{finite_or_null_sql(_METRIC_EXPRESSIONS.get(name, f'double({name})'))} AS {name}"
        for name in BASE_METRICS
    ]
    return joined.selectExpr(*join_keys, *metric_exprs)


def build_feature_panel(
    metrics: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Add momentum, change and log features and the target to ``compute_base_metrics`` output."""
    lag_exprs = {
        f"{metric}_lag{offset}": lag_sql(metric, offset)
        for metric in CHANGE_METRICS
        for offset in (
            MOMENTUM_LAGS if metric == "RelativeReturn" else CHANGE_LAGS.values()
        )
    }
    derived_exprs = {
        f"log1p_{metric}": f"log1p({metric})" for metric in LOG_TRANSFORM_METRICS
    } | {
        f"{metric}_pctchg_{period}": relative_change_sql(
            metric, f"{metric}_lag{offset}"
        )
        for metric in CHANGE_METRICS
        for period, offset in CHANGE_LAGS.items()
    }
    lagged = metrics.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in lag_exprs.items()]
    )
    return with_target(lagged, "RelativeReturn").selectExpr(
        *QUARTER_KEY,
        *[f"{derived_exprs.get(name, name)} AS {name}" for name in features],
        "next_excess_ret",
        "y_outperf",
    )
