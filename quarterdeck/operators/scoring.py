"""Prepare a quarter's training and scoring data, and select long/short picks from the scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.numbers import TIE_DECIMAL_PLACES, relative_change_sql
from quarterdeck.operators.features import ALL_FEATURES, CHANGE_METRICS
from quarterdeck.operators.panel import lag_sql
from quarterdeck.operators.portfolio import TOP_K, select_long_short
from quarterdeck.operators.preparation import FeatureStats, fit_feature_stats
from quarterdeck.operators.prices import QUARTER_KEY


def _is_labelled_before(quarter: date | None) -> Column:
    return (F.col("quarter") < quarter) & F.isnotnull("y_outperf")


@dataclass(frozen=True)
class ScoringQuarter:
    """One quarter of a materialized panel, with statistics fitted on earlier labelled rows."""

    panel: DataFrame
    quarter: date | None
    stats: FeatureStats

    @classmethod
    def of(
        cls,
        panel: DataFrame,
        quarter: date | None = None,
        features: Sequence[str] = ALL_FEATURES,
    ) -> ScoringQuarter:
        """Create an instance for ``quarter``, defaulting to the latest quarter in the panel."""
        if quarter is None:
            (quarter,) = panel.agg(F.max("quarter")).first()
        (stats,) = fit_feature_stats(panel, features, [_is_labelled_before(quarter)])
        return cls(panel, quarter, stats)

    @property
    def features(self) -> list[str]:
        """The feature names, in the order of the ``features`` array."""
        return list(self.stats.spreads)

    def history(self) -> DataFrame:
        """Return the labelled rows before the scoring quarter, without preprocessing."""
        return self.panel.filter(_is_labelled_before(self.quarter))

    def matrix(self) -> DataFrame:
        """Return the scoring quarter's rows with the prepared ``features`` array."""
        quarter_df = self.panel.filter(F.col("quarter") == self.quarter)
        return self.stats.model_input(quarter_df).select(*QUARTER_KEY, "features")

    def latest_against_prior(
        self, metrics: Sequence[str] = CHANGE_METRICS
    ) -> DataFrame:
        """Return each ticker's unclipped current and previous-row metrics and relative changes.

        Nulls are imputed with the same median the model used. The unsuffixed and ``_pctchg_qoq``
        columns duplicate ``_cur`` and ``_qoq`` for compatibility with the legacy schema.
        """
        imputed_df = self.stats.impute_median(self.panel.select(*QUARTER_KEY, *metrics))
        lagged_df = imputed_df.selectExpr(
            "*",
            f"{lag_sql('quarter', 1)} AS PrevQuarter",
            *[f"{lag_sql(m, 1)} AS {m}_prev" for m in metrics],
        ).filter(F.col("quarter") == self.quarter)

        def build_metric_exprs(m: str) -> list[str]:
            change_sql = relative_change_sql(m, f"{m}_prev")
            current_schema_exprs = [
                f"{m} AS {m}_cur",
                f"{m}_prev",
                f"{change_sql} AS {m}_qoq",
            ]
            return [*current_schema_exprs, m, f"{change_sql} AS {m}_pctchg_qoq"]

        metric_exprs = [expr for m in metrics for expr in build_metric_exprs(m)]
        return lagged_df.selectExpr(
            "ticker", "quarter AS CurQuarter", "PrevQuarter", *metric_exprs
        )

    def predictions_table(self, scored_df: DataFrame) -> DataFrame:
        """Join each scored stock's ``p_outperf`` with its current and prior metrics."""
        return scored_df.select(*QUARTER_KEY, "p_outperf").join(
            self.latest_against_prior(), "ticker"
        )


def select_picks(
    scored_df: DataFrame, k: int = TOP_K, min_prob: float = 0.0
) -> DataFrame:
    """Select the top and bottom ``k`` stocks by score, with ``side``, ``pick_rank`` and ``prob``.

    ``min_prob`` applies only to the long side.
    """
    picks_df = select_long_short(
        scored_df, k=k, score=F.round("p_outperf", TIE_DECIMAL_PLACES)
    )
    qualified_df = picks_df.filter(
        (F.col("side") == "short") | (F.col("p_outperf") >= min_prob)
    )
    return qualified_df.withColumnRenamed("p_outperf", "prob")
