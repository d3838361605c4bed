"""Equal-weight long and short portfolios of the highest- and lowest-scoring stocks.

Inputs have ``ticker``, ``quarter``, ``score``, ``next_excess_ret`` and ``y_outperf``, and ``by``
lists the columns that identify a model. Ties are broken by ascending ticker on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.columns import ColumnOrName, as_column
from quarterdeck.operators.ordering import top_k_per_group
from quarterdeck.operators.targets import with_target
from quarterdeck.runtime import materialize

TOP_K = 20
TRADING_COST = 0.001


def select_long_short(
    scored: DataFrame,
    by: Sequence[str] = (),
    k: int = TOP_K,
    score: ColumnOrName = "score",
) -> DataFrame:
    """Select each quarter's ``k`` highest and lowest scores, adding ``side`` and ``pick_rank``.

    With fewer than ``2 * k`` stocks, some appear on both sides.
    """
    score_col = as_column(score)
    sides = F.stack(F.lit(2), F.lit("long"), -score_col, F.lit("short"), score_col)
    stacked = scored.select("*", sides.alias("side", "_merit"))
    ranked = top_k_per_group(
        stacked, [*by, "quarter", "side"], ["_merit", "ticker"], k, "pick_rank"
    )
    return ranked.drop("_merit")


def collect_holdings(
    scored: DataFrame, k: int = TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return each quarter's ``long_tickers`` (best first) and ``short_tickers`` (worst first)."""

    def collect_tickers(side: str) -> Column:
        picks = F.collect_list(
            F.when(F.col("side") == side, F.struct("pick_rank", "ticker"))
        )
        return F.sort_array(picks)["ticker"].alias(f"{side}_tickers")

    picks = select_long_short(scored, by, k)
    return picks.groupBy(*by, "quarter").agg(
        collect_tickers("long"), collect_tickers("short")
    )


def select_top_picks(
    scored: DataFrame, by: Sequence[str] = (), k: int = TOP_K
) -> DataFrame:
    """Select each quarter's ``k`` highest scores, adding ``pick_rank``."""
    return top_k_per_group(
        scored, [*by, "quarter"], [-F.col("score"), "ticker"], k, "pick_rank"
    )


def _compute_hit_rates(picks: DataFrame, by: Sequence[str]) -> DataFrame:
    return picks.groupBy(*by).agg(
        F.expr("count(*) AS n_taken"),
        F.expr("avg(y_outperf) AS precision_at_k"),
        F.expr("avg(next_excess_ret) AS avg_next_excess"),
    )


def precision_at_k(
    scored: DataFrame, by: Sequence[str] = (), k: int = TOP_K
) -> DataFrame:
    """Compute the hit rate and mean return of the top ``k`` scores, pooled over all quarters."""
    order = [-F.col("score"), F.struct("ticker", "quarter")]
    return _compute_hit_rates(top_k_per_group(scored, by, order, k, "pick_rank"), by)


def precision_by_quarter(
    scored: DataFrame, by: Sequence[str] = (), k: int = TOP_K
) -> DataFrame:
    """Compute precision at ``k``, mean return and ``n_rows`` by quarter. Reads ``scored`` twice."""
    key = [*by, "quarter"]
    counts = scored.groupBy(*key).agg(F.count("*").alias("n_rows"))
    return counts.join(
        _compute_hit_rates(select_top_picks(scored, by, k), key).drop("n_taken"), key
    )


def portfolio_returns(
    scored: DataFrame, by: Sequence[str] = (), k: int = TOP_K
) -> DataFrame:
    """Compute each quarter's mean return per side, long-short spread and cumulative returns."""
    legs = (
        select_long_short(scored, by, k)
        .groupBy(*by, "quarter")
        .agg(
            F.expr(
                "coalesce(avg(IF(side = 'long', next_excess_ret, NULL)), 0D) AS long_excess"
            ),
            F.expr(
                "coalesce(avg(IF(side = 'short', next_excess_ret, NULL)), 0D) AS short_excess"
            ),
        )
        .selectExpr("*", "long_excess - short_excess AS long_short")
    )
    window = Window.partitionBy(*by).orderBy("quarter")
    curves = {"cum_long_only": "long_excess", "cum_long_short": "long_short"}
    return legs.withColumns(
        {
            curve: F.product(F.col(ret_col) + 1).over(window) - 1
            for curve, ret_col in curves.items()
        }
    )


def portfolio_turnover(
    scored: DataFrame,
    by: Sequence[str] = (),
    k: int = TOP_K,
    cost: float = TRADING_COST,
) -> DataFrame:
    """Compute turnover and returns net of trading costs for each quarter and ``side``.

    ``traded`` is the weight bought and sold to rebalance from the side's previous holdings: 1 for
    the initial portfolio, 0 if unchanged and 2 if fully replaced. Drift within a quarter is
    ignored. ``gross_return`` is the mean excess return, negated for the short side, and
    ``net_return`` subtracts ``cost`` per unit traded. Only the picks are grouped, so each holdings
    array has at most ``k`` tickers and each window partition at most one row per quarter.
    """
    holdings = (
        select_long_short(scored, by, k)
        .groupBy(*by, "quarter", "side")
        .agg(
            F.collect_set("ticker").alias("held"),
            F.avg("next_excess_ret").alias("mean"),
        )
    )
    window = Window.partitionBy(*by, "side").orderBy("quarter")
    holdings = holdings.withColumn(
        "earlier", F.coalesce(F.lag("held").over(window), F.array())
    )
    n_held = F.size("held")
    n_previous = F.size("earlier")
    n_retained = F.size(F.array_intersect("held", "earlier"))
    traded = (
        1
        + F.signum(n_previous)
        - 2 * F.try_divide(n_retained, F.greatest(n_held, n_previous))
    )
    gross_return = F.expr("coalesce(IF(side = 'long', mean, -mean), 0D)")
    return holdings.select(
        *by,
        "quarter",
        "side",
        n_held.alias("n_held"),
        (n_held - n_retained).alias("n_entered"),
        (n_previous - n_retained).alias("n_left"),
        traded.alias("traded"),
        gross_return.alias("gross_return"),
        (gross_return - cost * traded).alias("net_return"),
    ).withColumn("cum_net_return", F.product(F.col("net_return") + 1).over(window) - 1)


def momentum_backtest(returns: DataFrame, k: int = TOP_K) -> DataFrame:
    """Backtest buying each quarter's best performers by ``excess_ret`` and shorting its worst."""
    signals = with_target(returns).selectExpr(
        "ticker", "quarter", "excess_ret AS score", "next_excess_ret"
    )
    scored = materialize(signals.dropna())
    counts = scored.groupBy("quarter").agg(F.count("*").alias("n_stocks"))
    return counts.join(portfolio_returns(scored, k=k), "quarter")
