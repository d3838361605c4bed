"""Coverage reconciliation across the symbol list, prices, filings and news.

Reports which stocks are scored and which headlines are dropped. The panel uses the raw ticker as
its join key, so ``ABC.B`` in the news never matches ``ABC-B`` in the filings. This module groups
ticker variants by canonical ticker to measure the resulting data loss.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.text import canonical_ticker
from quarterdeck.operators.prices import QUARTER_KEY


def compute_universe_coverage(
    symbols: DataFrame, bars: DataFrame, panel: DataFrame, news: DataFrame
) -> DataFrame:
    """Compute coverage counts and a ``status`` for each canonical ticker in any input.

    ``bars``, ``panel`` and ``news`` have one row per ticker and quarter; ``panel`` is read twice.
    The status is 'no_facts' if the stock has no panel rows, and 'stale' if it has none in the
    panel's latest quarter. It is 'scored' if a single ticker variant has both a panel row and
    prices in that quarter, and 'scored_unpriced' otherwise.
    """
    present = F.lit(True)
    source_dfs = [
        symbols.select("ticker", present.alias("listed")),
        bars.select(*QUARTER_KEY, present.alias("priced")),
        panel.select(*QUARTER_KEY, present.alias("in_panel")),
        news.select(*QUARTER_KEY, "NewsCount"),
    ]
    flags = ("listed", "priced", "in_panel")
    flag_aggs = [(F.count_if(flag) > 0).alias(flag) for flag in flags]
    by_raw_ticker = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .groupBy(*QUARTER_KEY)
        .agg(*flag_aggs, F.expr("coalesce(sum(NewsCount), 0) AS n_headlines"))
    )
    by_quarter = by_raw_ticker.groupBy(
        canonical_ticker("ticker").alias("stock"), "quarter"
    ).agg(
        *flag_aggs,
        F.collect_set("ticker").alias("spellings"),
        F.expr("bool_or(priced AND in_panel) AS has_both"),
        F.expr("sum(n_headlines) AS n_all"),
        F.expr("sum(IF(in_panel, n_headlines, 0)) AS n_used"),
    )

    (latest_quarter,) = panel.select(F.max("quarter")).first()
    is_latest = F.col("quarter") == F.lit(latest_quarter).cast("date")
    status = (
        F.when(F.count_if("in_panel") == 0, "no_facts")
        .when(F.count_if(is_latest & F.col("in_panel")) == 0, "stale")
        .when(F.count_if(is_latest & F.col("has_both")) > 0, "scored")
        .otherwise("scored_unpriced")
    )
    return by_quarter.groupBy(F.col("stock").alias("ticker")).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("spellings")))).alias(
            "spellings"
        ),
        F.bool_or("listed").alias("listed"),
        F.count_if("priced").alias("n_price_quarters"),
        F.count_if("in_panel").alias("n_panel_quarters"),
        F.expr("max(IF(in_panel, quarter, NULL)) AS last_panel_quarter"),
        F.expr("sum(n_all) AS n_headlines"),
        F.expr("sum(n_used) AS n_headlines_used"),
        F.expr("sum(IF(in_panel, n_all - n_used, 0)) AS n_lost_to_spelling"),
        status.alias("status"),
    )


def count_by_status(coverage: DataFrame) -> DataFrame:
    """Count listed and unlisted stocks by status."""
    return coverage.groupBy("status").agg(
        F.expr("count_if(listed) AS n_listed"),
        F.expr("count_if(NOT listed) AS n_unlisted"),
    )
