"""Evaluation of external model forecasts. A series is keyed by run, sentiment source and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.operators import classes, forecasts, leaderboard, portfolio, ranking
from quarterdeck.operators.forecasts import SERIES_KEY
from quarterdeck.operators.targets import (
    RETURN_CLASSES,
    select_labelled_rows,
    with_return_class,
)
from quarterdeck.plans.source_study import write_comparisons
from quarterdeck.queries import inputs
from quarterdeck.runtime import materialize, new_scratch_path
from quarterdeck.sources.archive import RunArchive
from quarterdeck.sources.tables import read_table

_SERIES_AND_SPLIT = (*SERIES_KEY, "split")


def _load_test_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_outcomes(spark, data_dir).filter("split = 'test'").drop("split")


def _rank_series(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = leaderboard.model_summary(
        materialize(forecast_outcomes(spark, data_dir)), SERIES_KEY
    )
    return leaderboard.with_rank(
        summary, ["run_tag", "news_source"], "model_name", "model_rank"
    )


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast score to the stock's realised outcome."""
    labelled = select_labelled_rows(inputs.load_targets(spark, data_dir))
    return forecasts.forecast_outcomes(
        read_table(spark, data_dir, "forecasts"), labelled
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per series and split."""
    metrics = ranking.ranking_metrics(
        forecast_outcomes(spark, data_dir), _SERIES_AND_SPLIT
    )
    return metrics.select(*_SERIES_AND_SPLIT, "n_positive", "n_negative", "auc")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per series and split without sorting the scores."""
    return ranking.estimated_auc(forecast_outcomes(spark, data_dir), _SERIES_AND_SPLIT)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision per series and split."""
    metrics = ranking.ranking_metrics(
        forecast_outcomes(spark, data_dir), _SERIES_AND_SPLIT
    )
    return metrics.select(*_SERIES_AND_SPLIT, "n_rows", "ap")


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and mean excess return for each series' top 20 test-period scores."""
    return portfolio.precision_at_k(_load_test_outcomes(spark, data_dir), SERIES_KEY)


def precision_at_k_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and mean excess return for each series' top 20 scores per test quarter."""
    return portfolio.precision_by_quarter(
        materialize(_load_test_outcomes(spark, data_dir)), SERIES_KEY
    )


def quarterly_top_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 20 and bottom 20 stocks by score per series and test quarter."""
    return portfolio.select_long_short(
        _load_test_outcomes(spark, data_dir), SERIES_KEY
    ).select(
        *SERIES_KEY,
        "quarter",
        "side",
        "pick_rank",
        "ticker",
        "score",
        "next_excess_ret",
    )


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' long-only and long-short returns over the test period."""
    return portfolio.portfolio_returns(_load_test_outcomes(spark, data_dir), SERIES_KEY)


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio turnover and returns net of costs per series and test quarter."""
    return portfolio.portfolio_turnover(
        _load_test_outcomes(spark, data_dir), SERIES_KEY
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each series' ten metrics and its model rank within its run and sentiment source."""
    leaderboard_df = materialize(_rank_series(spark, data_dir))
    write_comparisons(leaderboard_df, new_scratch_path(spark, "leaderboard"))
    return leaderboard_df


def best_source_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best-performing sentiment source per run and model."""
    best_sources = leaderboard.best_source_per_model(
        _rank_series(spark, data_dir), ["run_tag"]
    )
    metric_cols = (
        *leaderboard.RANKED_BY,
        "acc_test",
        "cum_long_only_end",
        "cum_long_short_end",
    )
    return best_sources.select(
        "run_tag", "model_name", "news_source", "n_sources", *metric_cols
    )


def archive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the test predictions by run, rewrite the oldest run, and read the archive back."""
    predictions = materialize(_load_test_outcomes(spark, data_dir))
    archive = RunArchive(spark, new_scratch_path(spark, "archive"))
    archive.write_runs(predictions)
    (oldest_run_tag,) = predictions.selectExpr("min(run_tag)").first()
    if oldest_run_tag is not None:
        archive.write_run(predictions, oldest_run_tag)
    return archive.read()


def five_class_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each five-class forecast to the actual return class."""
    class_targets = with_return_class(
        materialize(select_labelled_rows(inputs.load_targets(spark, data_dir)))
    )
    return forecasts.five_class_outcomes(
        read_table(spark, data_dir, "forecasts"), class_targets
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return class confusion matrix per five-class series and split."""
    outcomes = five_class_outcomes(spark, data_dir)
    return classes.confusion_matrix(outcomes, RETURN_CLASSES, _SERIES_AND_SPLIT)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 by return class for each five-class series and split."""
    return classes.classification_report(
        five_class_outcomes(spark, data_dir), _SERIES_AND_SPLIT
    )
