"""Dashboard tables: price charts, news feeds, metric changes and pick cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.headers import ColumnResolver
from quarterdeck.functions.numbers import finite_or_null_sql
from quarterdeck.functions.text import canonical_ticker
from quarterdeck.functions.times import descending_time_key, utc_date
from quarterdeck.operators.features import CHANGE_METRICS
from quarterdeck.operators.filtering import drop_null_rows
from quarterdeck.operators.ordering import top_k_per_group, with_row_number
from quarterdeck.operators.reasons import Wording
from quarterdeck.operators.skew import lookup_join
from quarterdeck.operators.symbols import get_company_names

# Five years of 252 trading days.
CHART_BARS = 5 * 252

# Tie-breaker for headlines with the same timestamp: negative first, unknown sentiments last.
_DISPLAY_ORDER = ("negative", "positive", "neutral")
_DISPLAY_TITLE_SQL = "coalesce(title, url, '(untitled)')"
_DISPLAY_SENTIMENT_SQL = "coalesce(sentiment, 'neutral')"
_SENTIMENT_BY_COUNT_COLUMN = {
    "n_positive": "positive",
    "n_negative": "negative",
    "n_neutral": "neutral",
}


def price_history(prices: DataFrame, n_bars: int = CHART_BARS) -> DataFrame:
    """Return each ticker's latest ``n_bars`` closes and volumes, numbered oldest first."""
    newest_first = [descending_time_key("ts"), F.bitwise_not("line_no")]
    recent_bars = top_k_per_group(prices, ["ticker"], newest_first, n_bars, "age")
    bar_no = F.max("age").over(Window.partitionBy("ticker")) - F.col("age") + 1
    volume = F.coalesce("volume", F.lit(0.0))
    return recent_bars.select(
        "ticker", bar_no.alias("bar_no"), "ts", "close", volume.alias("volume")
    )


def filter_to_watchlist(
    df: DataFrame, watchlist: DataFrame, row_id: str = "line_no"
) -> DataFrame:
    """Keep rows whose ticker is on the watchlist, matching and returning canonical tickers."""
    tickers = watchlist.select(canonical_ticker("ticker").alias("ticker")).distinct()
    normalised_df = drop_null_rows(
        df.withColumn("ticker", canonical_ticker("ticker")), ["ticker"]
    )
    matched_df = lookup_join(
        normalised_df, tickers, ["ticker"], "left_semi", row_id=row_id
    )
    return matched_df.select(*df.columns)


def headline_feed(headlines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank each stock's headlines for display: newest first, with negative news first on ties."""
    display_df = headlines.select(
        "line_no",
        *by,
        canonical_ticker("ticker").alias("ticker"),
        "ts",
        F.expr(f"{_DISPLAY_TITLE_SQL} AS shown_title"),
        F.expr(f"{_DISPLAY_SENTIMENT_SQL} AS sentiment"),
    )
    priority = F.array_position(
        F.lit(list(reversed(_DISPLAY_ORDER))), F.col("sentiment")
    )
    order_by = [descending_time_key("ts"), -priority, "line_no"]
    return with_row_number(display_df, [*by, "ticker"], order_by, "feed_pos").select(
        "line_no",
        *by,
        "ticker",
        "feed_pos",
        utc_date("ts").alias("shown_date"),
        "shown_title",
        "sentiment",
    )


def count_sentiments(headlines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count all headlines by sentiment per canonical ticker. Null labels count as neutral."""
    counts = [
        F.expr(f"count_if({_DISPLAY_SENTIMENT_SQL} = '{sentiment}') AS {name}")
        for name, sentiment in _SENTIMENT_BY_COUNT_COLUMN.items()
    ]
    return headlines.groupBy(*by, canonical_ticker("ticker").alias("ticker")).agg(
        *counts
    )


def summarise_news(headlines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extend ``count_sentiments`` with each stock's two ``newest`` headlines (title, url, ts)."""
    key = [*by, "ticker"]
    display_columns = {
        "ticker": canonical_ticker("ticker"),
        "title": F.expr(_DISPLAY_TITLE_SQL),
    }
    display_df = headlines.withColumns(display_columns).select(
        *key, "title", "url", "ts", "line_no"
    )
    latest_two = top_k_per_group(
        display_df, key, [descending_time_key("ts"), "line_no"], 2, "place"
    )
    sorted_headlines = F.sort_array(
        F.collect_list(F.struct("place", "title", "url", "ts"))
    )
    newest_df = latest_two.groupBy(*key).agg(sorted_headlines.alias("newest"))
    return count_sentiments(headlines, by).join(newest_df, key, "full")


def headline_digest(
    headlines: DataFrame, by: Sequence[str] = (), summary: DataFrame | None = None
) -> DataFrame:
    """Flatten ``summarise_news`` into title and timestamp columns for the two latest headlines.

    Pass a precomputed ``summary`` to avoid scanning the headlines.
    """
    summary = summarise_news(headlines, by) if summary is None else summary
    columns = [
        f"get(newest, {index}).{column} AS {prefix}_{column}"
        for index, prefix in enumerate(("newest", "second"))
        for column in ("title", "ts")
    ]
    return summary.selectExpr("* EXCEPT (newest)", *columns)


def metric_changes(
    predictions: DataFrame, metrics: Sequence[str] = CHANGE_METRICS
) -> DataFrame:
    """Unpivot published predictions (current or legacy schema) to one row per stock and metric.

    A missing previous value is derived from the current value and the quarter-over-quarter change.
    """
    resolver = ColumnResolver(predictions, "predictions")

    def coalesce_numeric_sql(*names: str) -> str:
        columns = resolver.find(*map(str.lower, names)) or ["NULL"]
        return f"coalesce({', '.join(f'try_cast({column} AS double)' for column in columns)})"

    stack_args = ", ".join(
        f"'{m}', {coalesce_numeric_sql(f'{m}_cur', m)}, {coalesce_numeric_sql(f'{m}_prev')}, "
        f"{coalesce_numeric_sql(f'{m}_qoq', f'{m}_pctchg_qoq')}"
        for m in metrics
    )
    unpivoted_df = predictions.select(
        resolver.required("ticker").alias("ticker"),
        F.expr(f"stack({len(metrics)}, {stack_args}) AS (metric, cur, prev, qoq)"),
    )
    derived_prev_sql = finite_or_null_sql(
        "IF(qoq > -1, try_divide(cur, 1 + qoq), NULL)"
    )
    return unpivoted_df.withColumn(
        "prev", F.expr(f"coalesce(prev, {derived_prev_sql})")
    )


def build_pick_cards(
    picks: DataFrame,
    wording: Wording,
    symbols: DataFrame | None = None,
    prices: DataFrame | None = None,
    headlines: DataFrame | None = None,
) -> DataFrame:
    """Enrich each pick with its company name, reasons, latest close and sentiment counts.

    If an optional input is omitted, the schema is unchanged and its columns get empty defaults.
    Reads ``picks`` several times.
    """
    cards = picks.withColumns(
        {"stock": canonical_ticker("ticker"), "reasons": wording.of_contributions()}
    )
    if symbols is not None:
        cards = cards.join(get_company_names(symbols), "ticker", "left")
    if prices is not None:
        cards = cards.join(_get_latest_closes(prices, picks), "ticker", "left")
    if headlines is not None:
        sentiment_counts = count_sentiments(
            filter_to_watchlist(headlines, picks)
        ).withColumnRenamed("ticker", "stock")
        cards = cards.join(sentiment_counts, "stock", "left")

    def column_or_default(name: str, default: str) -> Column:
        column_sql = name if name in cards.columns else "NULL"
        return F.expr(f"coalesce({column_sql}, {default}) AS {name}")

    other_reasons_sql = "array_join(slice(reasons, 2, size(reasons)), ', ')"
    return cards.select(
        "side",
        "pick_rank",
        "ticker",
        "prob",
        column_or_default("company", "''"),
        F.get("reasons", 0).alias("main_reason"),
        F.expr(f"IF(size(reasons) > 0, {other_reasons_sql}, NULL) AS other_reasons"),
        column_or_default("last_close", "double(NULL)"),
        column_or_default("n_bars", "0L"),
        *[
            column_or_default(name, "bigint(NULL)")
            for name in _SENTIMENT_BY_COUNT_COLUMN
        ],
    )


def _get_latest_closes(prices: DataFrame, picks: DataFrame) -> DataFrame:
    """Return the latest close and the number of chart bars for each picked ticker."""
    picked_tickers = picks.select("ticker").distinct()
    bars = lookup_join(
        prices, picked_tickers, ["ticker"], "left_semi", row_id="line_no"
    )
    return bars.groupBy("ticker").agg(
        F.expr("max_by(close, struct(ts, line_no)) AS last_close"),
        F.expr(f"least(count(*), {CHART_BARS}) AS n_bars"),
    )
