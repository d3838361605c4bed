"""Univariate feature screening by rank correlation with next quarter's excess return."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.columns import string_array
from quarterdeck.operators.ordering import with_centred_ranks
from quarterdeck.operators.preparation import feature_array
from quarterdeck.runtime import repartition_small_scan

# Round to this precision before ranking so that ties do not depend on summation order.
RANK_DECIMAL_PLACES = 9

_ROWS_PER_TASK = 1_000


def compute_rank_correlations(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the Spearman correlation of each feature with ``next_excess_ret`` per quarter.

    ``labelled_df`` holds materialized panel rows with a ``split`` column. Each feature is ranked
    over its own ``n_pairs`` non-null rows, so its nulls do not affect other features.
    ``rank_corr`` is null if there are fewer than two rows or either variable is constant.
    ``mean_corr`` and ``sd_corr`` are computed per feature and split.
    """
    outcome = F.round("next_excess_ret", RANK_DECIMAL_PLACES).alias("outcome")
    df = repartition_small_scan(labelled_df, "ticker", _ROWS_PER_TASK).select(
        "*", outcome
    )
    exploded_values = F.posexplode(feature_array(features)).alias("position", "value")
    pairs_df = df.select("ticker", "quarter", "outcome", exploded_values).filter(
        "value IS NOT NULL"
    )
    group_keys = ["position", "quarter"]
    ranked_df = with_centred_ranks(
        pairs_df.withColumn("value", F.round("value", RANK_DECIMAL_PLACES)),
        group_keys,
        {"x": "value", "y": "outcome"},
        row_id="ticker",
    )
    cosine_sql = (
        "try_divide(sum(double(x) * y), sqrt(sum(double(x) * x) * sum(double(y) * y)))"
    )
    corr_df = ranked_df.groupBy(*group_keys).agg(
        F.count("*").alias("n"), F.expr(f"{cosine_sql} AS cosine")
    )

    exploded_names = F.posexplode(string_array(features)).alias("position", "feature")
    spine_df = (
        labelled_df.select("quarter", "split").distinct().select("*", exploded_names)
    )
    split_window = Window.partitionBy("feature", "split")
    return (
        spine_df.join(corr_df, group_keys, "left")
        .selectExpr(
            "feature",
            "quarter",
            "split",
            "coalesce(n, 0) AS n_pairs",
            "IF(abs(cosine) > 1, sign(cosine), cosine) AS rank_corr",
        )
        .withColumns(
            {
                "mean_corr": F.avg("rank_corr").over(split_window),
                "sd_corr": F.stddev("rank_corr").over(split_window),
            }
        )
    )


def summarise_correlations(correlations: DataFrame) -> DataFrame:
    """Pivot train and test statistics to one row per feature, flagging means of the same sign."""
    agg_functions = {"n_quarters": "count", "mean_corr": "avg", "sd_corr": "stddev"}
    agg_exprs = [
        F.expr(f"{function}(IF(split = '{split}', rank_corr, NULL)) AS {name}_{split}")
        for name, function in agg_functions.items()
        for split in ("train", "test")
    ]
    summary_df = correlations.groupBy("feature").agg(*agg_exprs)
    return summary_df.selectExpr(
        "*", "mean_corr_train * mean_corr_test > 0 AS keeps_sign"
    )
