"""Incremental refresh of quarterly bars and excess returns from new and late daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterdeck.functions.times import quarter_end
from quarterdeck.operators.ordering import last_per_key
from quarterdeck.operators.prices import (
    BAR_COLUMNS,
    QUARTER_KEY,
    with_quarterly_return_stats,
    summarise_quarters,
    with_excess_return,
)
from quarterdeck.operators.skew import lookup_join
from quarterdeck.runtime import materialize
from quarterdeck.sources.loaders import load_prices
from quarterdeck.sources.quarterly_table import (
    QuarterlyTable,
    build_quarter_filter,
    replacing,
)
from quarterdeck.streaming.landing import start_foreach_batch, read_batches, write_batch

_QUARTERLY_SCHEMA = (
    "ticker string, quarter date, n_days bigint, first_close double, last_close double, "
    "q_ret double, ret_vol_q double, sum_volume double, avg_volume double, vol_vol_q double, "
    "dollar_vol_sum double, dollar_vol_mean double, excess_ret double, "
    "inner_count bigint, inner_mean double, inner_squares double"
)


def _get_quarterly_table(spark: SparkSession, folder: str) -> QuarterlyTable:
    return QuarterlyTable(spark, f"{folder}/quarterly", _QUARTERLY_SCHEMA)


def current_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarterly bars and excess returns maintained by ``refresh_stream``."""
    return _get_quarterly_table(spark, folder).read().select(*BAR_COLUMNS, "excess_ret")


def refresh_stream(
    raw_prices: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Store daily bars, deduplicated by ``line_no``, and rewrite only the affected quarters.

    A bar affects its own quarter's aggregates, every ticker's excess return in that quarter, and
    its ticker's volatility in the next quarter. Only the daily bars for that ticker and quarter are
    re-aggregated, only that ticker's cross-quarter statistics are recomputed, and the market
    average is recomputed only for the changed quarters.
    """
    quarterly_table = _get_quarterly_table(raw_prices.sparkSession, folder)

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            load_prices(batch).withColumn("quarter", quarter_end("ts"))
        )
        daily_bars = _store_daily_bars(incoming, f"{folder}/daily", batch_id)
        affected_keys = incoming.select(*QUARTER_KEY).distinct()
        affected_bars = lookup_join(
            daily_bars, affected_keys, QUARTER_KEY, "left_semi", row_id="line_no"
        )

        quarterly_table.recover()
        existing = quarterly_table.read()
        tickers = affected_keys.select("ticker").distinct()
        histories = lookup_join(
            existing, tickers, ["ticker"], "left_semi", row_id="quarter"
        )
        quarterly_table.update(
            _compute_changed_quarters(histories, summarise_quarters(affected_bars)),
            _recompute_excess_returns,
        )

    return start_foreach_batch(raw_prices, refresh_batch, folder, every)


def _store_daily_bars(incoming: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write the bars not seen in earlier batches and return all bars in the affected quarters.

    Files are sorted by quarter so that later reads can skip other quarters using Parquet statistics.
    """
    spark = incoming.sparkSession
    quarter_filter = build_quarter_filter(incoming)
    if batch_id > 0:
        existing = read_batches(spark, folder, through=batch_id - 1).filter(
            quarter_filter
        )
        existing_ids = existing.select("line_no")
        incoming_ids = incoming.select("line_no").distinct()
        duplicate_ids = lookup_join(
            existing_ids, incoming_ids, ["line_no"], "left_semi", row_id="line_no"
        )
        incoming = lookup_join(
            incoming, duplicate_ids.distinct(), ["line_no"], "left_anti", row_id="ts"
        )
    write_batch(incoming.sortWithinPartitions("quarter"), folder, batch_id)
    return read_batches(spark, folder, through=batch_id).filter(quarter_filter)


def _compute_changed_quarters(existing: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each updated quarter and the ticker's next one, with return statistics recomputed."""
    versions = summaries.withColumn("is_new", F.lit(True)).unionByName(
        existing.select(*summaries.columns, F.lit(False).alias("is_new"))
    )
    lookback_window = Window.partitionBy("ticker").orderBy("quarter").rowsBetween(-1, 0)
    with_stats = with_quarterly_return_stats(
        last_per_key(versions, QUARTER_KEY, ["is_new"])
    )
    flagged = with_stats.withColumn("is_changed", F.max("is_new").over(lookback_window))
    return flagged.filter("is_changed").drop("is_new", "is_changed")


def _recompute_excess_returns(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the existing quarters and recompute their excess returns."""
    return with_excess_return(replacing(existing, updates, QUARTER_KEY)).drop(
        "mkt_ret", "n_tickers"
    )
