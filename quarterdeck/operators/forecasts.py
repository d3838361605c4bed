"""Join external model forecasts to realised stock outcomes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.numbers import finite_or_null
from quarterdeck.operators.prices import QUARTER_KEY
from quarterdeck.operators.targets import OUTPERFORMING_CLASSES, RETURN_CLASSES

SERIES_KEY = ("run_tag", "news_source", "model_name")


def _get_latest_forecasts(forecasts: DataFrame, **values: Column) -> DataFrame:
    """Return ``values`` from the latest forecast per series, ticker and quarter, even if null."""
    grouped = forecasts.groupBy(
        *SERIES_KEY, "ticker", F.col("quarter_end").alias("quarter")
    )
    return grouped.agg(
        *[F.max_by(v, "forecast_id").alias(name) for name, v in values.items()]
    )


def forecast_outcomes(forecasts: DataFrame, labelled_panel: DataFrame) -> DataFrame:
    """Join each latest ``score``, if finite, to the split, return and label of its panel row."""
    scores = _get_latest_forecasts(forecasts, score=finite_or_null("score")).filter(
        "score IS NOT NULL"
    )
    # Both sides grow with the data, so use a sort-merge join, which can spill to disk.
    return scores.join(labelled_panel.hint("merge"), list(QUARTER_KEY)).select(
        *SERIES_KEY, *QUARTER_KEY, "split", "score", "next_excess_ret", "y_outperf"
    )


def five_class_outcomes(forecasts: DataFrame, class_targets: DataFrame) -> DataFrame:
    """Join each latest forecast's top class and outperformance probability to the true class.

    Ties for the top class are broken alphabetically.
    """
    class_names = sorted(RETURN_CLASSES)

    def get_probability(name: str) -> Column:
        entries = F.filter(
            "class_probs",
            lambda e: (e["class_name"] == name) & (F.abs(e["prob"]) < math.inf),
        )
        return F.try_element_at(entries, F.lit(-1))["prob"]

    probs = F.when(
        F.isnotnull("class_probs"), F.array(*map(get_probability, class_names))
    )
    outperf_probs = [
        f"coalesce(probs[{class_names.index(name)}], 0D)"
        for name in OUTPERFORMING_CLASSES
    ]
    predictions = _get_latest_forecasts(
        forecasts.withColumn("probs", probs),
        top_class=F.array_position("probs", F.array_max("probs")).cast("int"),
        p_outperf=F.expr(" + ".join(outperf_probs)),
    ).filter("top_class IS NOT NULL")
    pred_class = F.element_at(F.lit(class_names), F.col("top_class")).alias(
        "pred_class"
    )
    return predictions.join(class_targets, list(QUARTER_KEY)).select(
        *SERIES_KEY, *QUARTER_KEY, "split", "target_class", pred_class, "p_outperf"
    )
