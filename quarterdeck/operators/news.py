"""Counts and summaries of labelled headlines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.text import canonical_ticker
from quarterdeck.functions.times import quarter_end

# 2**14 HyperLogLog registers give a standard error below 1%.
_SKETCH_PRECISION = 14


def news_quarterly(headlines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count headlines per ticker and quarter, in total and by sentiment. Supports streaming input.

    Unknown and missing sentiments count only towards ``NewsCount``.
    """
    counts = headlines.groupBy(*by, "ticker", quarter_end("ts").alias("quarter")).agg(
        F.expr("count(*) AS NewsCount"),
        F.expr("count_if(sentiment = 'positive') AS NewsPos"),
        F.expr("count_if(sentiment = 'negative') AS NewsNeg"),
        F.expr("count_if(sentiment = 'neutral') AS NewsNeu"),
    )
    return counts.selectExpr("*", "NewsPos - NewsNeg AS NewsPosMinusNeg")


def headline_coverage(headlines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count headlines and distinct tickers, normalising share class notation."""
    ticker_counts = headlines.groupBy(*by, "ticker").count()
    return ticker_counts.groupBy(*by).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_headlines"),
        F.count_distinct(canonical_ticker("ticker")).alias("n_tickers"),
    )


def estimate_coverage(headlines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the headline count and approximate distinct ticker and story counts per quarter.

    Only fixed-size HyperLogLog sketches are shuffled, not the titles.
    """

    def estimate_distinct(value: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, _SKETCH_PRECISION))

    story_hash = F.expr("IF(title IS NULL OR url IS NULL, NULL, xxhash64(title, url))")
    return headlines.groupBy(*by, quarter_end("ts").alias("quarter")).agg(
        F.count("*").alias("n_headlines"),
        estimate_distinct(F.xxhash64(canonical_ticker("ticker"))).alias("n_tickers"),
        estimate_distinct(story_hash).alias("n_stories"),
    )
