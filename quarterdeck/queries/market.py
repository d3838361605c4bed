"""Queries over filings and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.operators import filings, point_in_time, portfolio, prices
from quarterdeck.operators.quarantine import COLUMN_CHECKS
from quarterdeck.plans.panel import build_excess_returns, build_fundamentals
from quarterdeck.plans.quarantine import quarantine_inputs
from quarterdeck.queries import inputs
from quarterdeck.runtime import new_scratch_path
from quarterdeck.sources.loaders import load_facts
from quarterdeck.sources.tables import read_table


def quarantine_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the filing, price and labelled headline rows that the loaders drop or null out."""
    raw_inputs = {name: read_table(spark, data_dir, name) for name in COLUMN_CHECKS}
    return quarantine_inputs(raw_inputs, new_scratch_path(spark, "quarantine"))


def latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently filed value of each reported measure."""
    return filings.latest_filings(
        load_facts(read_table(spark, data_dir, "filing_facts"))
    )


def quarterly_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot fundamentals into one row per ticker and quarter."""
    return build_fundamentals(read_table(spark, data_dir, "filing_facts"))


def point_in_time_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fundamentals as of each quarter end with the panel's to expose look-ahead bias."""
    facts = load_facts(read_table(spark, data_dir, "filing_facts"))
    return point_in_time.point_in_time_fundamentals(facts)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return and traded value of each daily bar."""
    return prices.daily_returns(inputs.prices(spark, data_dir))


def quarterly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return, volatility and volume per ticker and quarter."""
    return prices.quarterly_bars(inputs.prices(spark, data_dir))


def market_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly equal-weight market return, the benchmark for the picks."""
    return prices.market_returns(
        prices.quarterly_returns(inputs.prices(spark, data_dir))
    )


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's quarterly excess return over the equal-weight market."""
    return build_excess_returns(read_table(spark, data_dir, "price_bars"))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying each quarter's top 20 performers and shorting its bottom 20."""
    return portfolio.momentum_backtest(excess_returns(spark, data_dir))
