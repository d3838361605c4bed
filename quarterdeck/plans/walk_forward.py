"""Walk-forward backtest: rerun the quarterly job per test quarter on data known at the time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.models.boosting import Boosting
from quarterdeck.models.training import Params, TrainingSet, training_sets
from quarterdeck.models.trees import Booster, fit_boosters
from quarterdeck.operators.features import ALL_FEATURES
from quarterdeck.operators.ordering import with_row_number
from quarterdeck.operators.portfolio import TOP_K, collect_holdings, portfolio_returns
from quarterdeck.operators.targets import TRAIN_END
from quarterdeck.plans.publishing import PUBLISHED_MODEL_PARAMS
from quarterdeck.runtime import map_concurrently, materialize, small_table
from quarterdeck.sources.csv_files import write_reports
from quarterdeck.sources.files import require_empty_folder

_SCORES_SCHEMA = (
    "ticker string, quarter date, n_train long, next_excess_ret double, y_outperf int, "
    "p_outperf double"
)


def walk_forward_scores(
    panel: DataFrame,
    cutoff_date: date = TRAIN_END,
    features: Sequence[str] = ALL_FEATURES,
    params: Params = PUBLISHED_MODEL_PARAMS,
) -> DataFrame:
    """Score and rank the labelled rows after ``cutoff_date``, fitting one model per quarter.

    A label only becomes available with the ticker's next row, so each model is trained on the rows
    whose next row is no later than the scored quarter. Raises if a quarter has no training rows.
    """
    spark = panel.sparkSession
    known_by = F.lead("quarter").over(Window.partitionBy("ticker").orderBy("quarter"))
    labelled = materialize(
        panel.withColumn("known_by", known_by).filter("y_outperf IS NOT NULL")
    )
    test_quarters_df = (
        labelled.filter(F.col("quarter") > cutoff_date).select("quarter").distinct()
    )
    quarters = sorted(quarter for (quarter,) in test_quarters_df.collect())

    def score_quarter(
        quarter: date, train_set: TrainingSet, booster: Booster
    ) -> DataFrame:
        test_df = train_set.prepare(labelled.filter(F.col("quarter") == quarter))
        return booster.with_probabilities(test_df).selectExpr(
            "ticker",
            "quarter",
            f"{train_set.n_rows}L AS n_train",
            "next_excess_ret",
            "y_outperf",
            "probabilities[1] AS p_outperf",
        )

    train_filters = [F.col("known_by") <= quarter for quarter in quarters]
    train_sets = training_sets(labelled, features, train_filters) if quarters else []
    boosters = fit_boosters(train_sets, Boosting(**params)) if quarters else []
    score_dfs = map_concurrently(
        spark, lambda args: score_quarter(*args), zip(quarters, train_sets, boosters)
    )
    scores = materialize(
        reduce(DataFrame.union, score_dfs, small_table(spark, [], _SCORES_SCHEMA))
    )
    ranked = with_row_number(
        scores, ["quarter"], [-F.col("p_outperf"), "ticker"], "score_rank"
    )
    return ranked.withColumn("score_rank", F.col("score_rank").cast("int"))


def build_portfolio(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """Build each quarter's long and short holdings and returns from ``walk_forward_scores``."""
    scored = scores.withColumnRenamed("p_outperf", "score")
    stock_counts = scored.groupBy("quarter", "n_train").agg(
        F.count("*").alias("n_stocks")
    )
    holdings = stock_counts.join(collect_holdings(scored, k), "quarter")
    return holdings.join(portfolio_returns(scored, k=k), "quarter")


def walk_forward_portfolio(
    panel: DataFrame,
    folder: str,
    k: int = TOP_K,
    cutoff_date: date = TRAIN_END,
    features: Sequence[str] = ALL_FEATURES,
    params: Params = PUBLISHED_MODEL_PARAMS,
) -> DataFrame:
    """Compound the returns of each test quarter's picks, and write the scores and return series."""
    require_empty_folder(panel.sparkSession, folder)
    scores = walk_forward_scores(panel, cutoff_date, features, params)
    portfolio = materialize(build_portfolio(scores.drop("score_rank"), k))
    return_series = portfolio.drop("long_tickers", "short_tickers")
    write_reports({"scores": scores, "portfolio": return_series}, folder)
    return portfolio
