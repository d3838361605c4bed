"""Aggregate daily price bars into quarterly return, volatility, volume and excess return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.numbers import finite_or_null, simple_return
from quarterdeck.functions.times import quarter_end
from quarterdeck.operators.ordering import with_lag

BAR_ORDER = ("ts", "line_no")
QUARTER_KEY = ("ticker", "quarter")
BAR_COLUMNS = (
    *QUARTER_KEY,
    "n_days",
    "first_close",
    "last_close",
    "q_ret",
    "ret_vol_q",
    "sum_volume",
    "avg_volume",
    "vol_vol_q",
    "dollar_vol_sum",
    "dollar_vol_mean",
)


def _daily_metric_columns() -> dict[str, Column]:
    return {
        "ret_d": simple_return("close", "previous_close"),
        "dollar_vol": finite_or_null(F.expr("close * volume")),
    }


def _first_and_last_close() -> list[Column]:
    return [
        F.expr("min_by(close, struct(ts, line_no)) AS first_close"),
        F.expr("max_by(close, struct(ts, line_no)) AS last_close"),
    ]


def _aggregate_unless_constant(column: str, agg_sql: str, constant_sql: str) -> Column:
    """Use ``agg_sql``, or ``constant_sql`` for a constant column to avoid floating-point noise."""
    return F.expr(f"IF(min({column}) = max({column}), {constant_sql}, {agg_sql})")


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute each bar's dollar volume and its return since the ticker's previous bar."""
    bars_df = with_lag(prices, ["ticker"], BAR_ORDER, "close", "previous_close")
    return bars_df.withColumns(_daily_metric_columns()).select(
        "line_no", "ticker", "ts", *_daily_metric_columns()
    )


def quarterly_returns(prices: DataFrame) -> DataFrame:
    """Compute the return from each quarter's first close to its last.

    Unlike ``quarterly_bars``, this needs no window, so bars are pre-aggregated before the shuffle.
    """
    grouped = prices.groupBy("ticker", quarter_end("ts").alias("quarter"))
    q_ret = simple_return("last_close", "first_close").alias("q_ret")
    return grouped.agg(*_first_and_last_close()).select(*QUARTER_KEY, q_ret)


def summarise_quarters(prices: DataFrame) -> DataFrame:
    """Aggregate bars per ticker and quarter, using only data from within that quarter.

    Intra-quarter returns are stored as a count, a mean and a sum of squared deviations, so that
    ``with_quarterly_return_stats`` can merge in the return across the quarter boundary.
    """
    with_quarter_df = prices.withColumn("quarter", quarter_end("ts"))
    bars_df = with_lag(
        with_quarter_df, QUARTER_KEY, BAR_ORDER, "close", "previous_close"
    )
    constant_stddev_sql = "IF(count(volume) > 1, 0D, NULL)"
    return (
        bars_df.withColumns(_daily_metric_columns())
        .groupBy(*QUARTER_KEY)
        .agg(
            F.expr("count(*) AS n_days"),
            *_first_and_last_close(),
            F.expr("coalesce(sum(volume), 0D) AS sum_volume"),
            F.expr("avg(volume) AS avg_volume"),
            _aggregate_unless_constant(
                "volume", "stddev_samp(volume)", constant_stddev_sql
            ).alias("vol_vol_q"),
            F.expr("coalesce(sum(dollar_vol), 0D) AS dollar_vol_sum"),
            F.expr("avg(dollar_vol) AS dollar_vol_mean"),
            F.expr("count(ret_d) AS inner_count"),
            _aggregate_unless_constant("ret_d", "avg(ret_d)", "min(ret_d)").alias(
                "inner_mean"
            ),
            _aggregate_unless_constant(
                "ret_d", "var_pop(ret_d) * count(ret_d)", "0D"
            ).alias("inner_squares"),
        )
    )


def with_quarterly_return_stats(summaries: DataFrame) -> DataFrame:
    """Add ``q_ret``, and ``ret_vol_q`` including the return from the previous quarter's last bar.

    Each ticker has one row per calendar quarter, so window partitions stay small regardless of
    the number of bars.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("quarter")
    volatility_sql = """
        CASE WHEN entry_ret IS NULL THEN sqrt(try_divide(inner_squares, inner_count - 1))
        ELSE sqrt(
            try_divide(inner_squares, inner_count)
            + pow(entry_ret - inner_mean, 2) / (inner_count + 1)
        ) END
    """
    return_cols = {
        "q_ret": simple_return("last_close", "first_close"),
        "entry_ret": simple_return(
            "first_close", F.lag("last_close").over(ticker_window)
        ),
    }
    stats_df = summaries.withColumns(return_cols).withColumn(
        "ret_vol_q", F.expr(volatility_sql)
    )
    return stats_df.drop("entry_ret")


def quarterly_bars(prices: DataFrame) -> DataFrame:
    """Compute return, volatility and volume metrics per ticker and quarter."""
    return with_quarterly_return_stats(summarise_quarters(prices)).selectExpr(
        *BAR_COLUMNS
    )


def market_returns(quarterly_df: DataFrame) -> DataFrame:
    """Compute the equal-weighted mean of ``q_ret`` and the priced ticker count per quarter."""
    return quarterly_df.groupBy("quarter").agg(
        F.expr("avg(q_ret) AS mkt_ret"), F.expr("count(*) AS n_tickers")
    )


def with_excess_return(quarterly_df: DataFrame) -> DataFrame:
    """Add the market return and each ticker's excess return. Scans ``quarterly_df`` twice.

    Market returns have one row per calendar quarter, so they are safe to broadcast.
    """
    joined_df = quarterly_df.join(
        F.broadcast(market_returns(quarterly_df)), "quarter", "left"
    )
    return joined_df.selectExpr(
        *quarterly_df.columns, "mkt_ret", "n_tickers", "q_ret - mkt_ret AS excess_ret"
    )
