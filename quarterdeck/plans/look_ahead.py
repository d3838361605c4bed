"""Measure look-ahead bias: the backtest gain due to filings that were not yet available."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.models.training import Params, training_sets
from quarterdeck.models.trees import fit_boosted_trees
from quarterdeck.operators.features import ALL_FEATURES
from quarterdeck.operators.leaderboard import METRICS, model_summary
from quarterdeck.operators.portfolio import TOP_K, collect_holdings, portfolio_returns
from quarterdeck.operators.prices import QUARTER_KEY
from quarterdeck.operators.ranking import ranking_metrics
from quarterdeck.operators.targets import TRAIN_END, select_labelled_rows
from quarterdeck.plans.publishing import PUBLISHED_MODEL_PARAMS
from quarterdeck.runtime import materialize, run_concurrently
from quarterdeck.sources.csv_files import write_reports
from quarterdeck.sources.files import require_empty_folder

HINDSIGHT = "hindsight"
POINT_IN_TIME = "point_in_time"


def compare_metrics(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ten metrics for both panels, with hindsight minus point-in-time ``difference``."""
    unpivoted = model_summary(scores, ["panel"], k).unpivot(
        "panel", METRICS, "metric", "value"
    )
    pivoted = (
        unpivoted.groupBy("metric")
        .pivot("panel", [HINDSIGHT, POINT_IN_TIME])
        .max("value")
    )
    return pivoted.withColumn("difference", F.col(HINDSIGHT) - F.col(POINT_IN_TIME))


def compare_by_quarter(test_scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """Compute test set ROC AUC, picks and returns for each ``panel`` and quarter.

    ``look_ahead_gain`` is the hindsight panel's cumulative long-short return minus the
    point-in-time panel's, as of that quarter.
    """
    keys = ["panel", "quarter"]
    metrics = ranking_metrics(test_scores, [*keys, "n_train"])
    signed_return = F.expr(
        f"IF(panel = '{HINDSIGHT}', cum_long_short, -cum_long_short)"
    )
    return (
        metrics.selectExpr(*keys, "n_train", "n_rows AS n_stocks", "auc")
        .join(collect_holdings(test_scores, k, by=["panel"]), keys)
        .join(portfolio_returns(test_scores, ["panel"], k), keys)
        .withColumn(
            "look_ahead_gain", F.sum(signed_return).over(Window.partitionBy("quarter"))
        )
    )


def look_ahead_backtest(
    hindsight_panel: DataFrame,
    point_in_time_panel: DataFrame,
    folder: str,
    k: int = TOP_K,
    train_end: date = TRAIN_END,
    features: Sequence[str] = ALL_FEATURES,
    params: Params = PUBLISHED_MODEL_PARAMS,
) -> DataFrame:
    """Train the published model on both panels and return the ``compare_by_quarter`` result.

    Clip bounds, medians and trees are fitted separately for each panel. Writes the test scores, the
    portfolio series and the ``compare_metrics`` result to ``folder``.
    """
    spark = hindsight_panel.sparkSession
    require_empty_folder(spark, folder)

    def train_and_score(name: str, panel: DataFrame) -> DataFrame:
        labelled = materialize(select_labelled_rows(panel, train_end))
        (train_set,) = training_sets(labelled, features, [F.col("split") == "train"])
        scored = fit_boosted_trees(train_set, **params).with_probabilities(
            train_set.prepare(labelled)
        )
        metadata_exprs = f"'{name}' AS panel", f"{train_set.n_rows}L AS n_train"
        outcome_cols = *QUARTER_KEY, "split", "next_excess_ret", "y_outperf"
        return materialize(
            scored.selectExpr(
                *metadata_exprs, *outcome_cols, "probabilities[1] AS score"
            )
        )

    hindsight_scores, point_in_time_scores = run_concurrently(
        spark,
        lambda: train_and_score(HINDSIGHT, hindsight_panel),
        lambda: train_and_score(POINT_IN_TIME, point_in_time_panel),
    )
    scores = hindsight_scores.union(point_in_time_scores)
    test_scores = scores.filter("split = 'test'").drop("split")
    comparison = materialize(compare_by_quarter(test_scores, k))
    reports = {
        "scores": test_scores.withColumnRenamed("score", "p_outperf"),
        "portfolio": comparison.drop("long_tickers", "short_tickers"),
        "metrics": compare_metrics(scores, k),
    }
    write_reports(reports, folder)
    return comparison
