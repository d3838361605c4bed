"""Build the feature panel, or its individual components, from the raw inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.operators.features import ALL_FEATURES
from quarterdeck.operators.filings import latest_filings, quarterly_fundamentals
from quarterdeck.operators.news import news_quarterly
from quarterdeck.operators.panel import compute_base_metrics, build_feature_panel
from quarterdeck.operators.point_in_time import as_of_fundamentals
from quarterdeck.operators.prices import (
    QUARTER_KEY,
    quarterly_bars,
    quarterly_returns,
    with_excess_return,
)
from quarterdeck.operators.targets import outperform_targets
from quarterdeck.runtime import materialize, run_concurrently
from quarterdeck.sources.loaders import load_facts, load_labelled_headlines, load_prices


def build_fundamentals(raw_facts: DataFrame) -> DataFrame:
    """Build one wide row of fundamentals per ticker and quarter from the latest filings."""
    return quarterly_fundamentals(latest_filings(load_facts(raw_facts)))


def build_known_fundamentals(raw_facts: DataFrame) -> DataFrame:
    """Build the ``build_fundamentals`` rows using only facts filed by each quarter's end."""
    return as_of_fundamentals(load_facts(raw_facts))


def build_excess_returns(raw_prices: DataFrame) -> DataFrame:
    """Compute quarterly excess returns over the market in one scan of the daily bars."""
    return with_excess_return(materialize(quarterly_returns(load_prices(raw_prices))))


def build_bars(raw_prices: DataFrame) -> DataFrame:
    """Compute all quarterly price and volume aggregates, plus the excess return over the market."""
    return with_excess_return(materialize(quarterly_bars(load_prices(raw_prices))))


def parse_labeller_headlines(
    raw_headlines: DataFrame, labeller: str | None = None
) -> DataFrame:
    """Parse labelled headlines into typed columns, optionally filtering to one labeller."""
    headlines = load_labelled_headlines(raw_headlines, labeller)
    return (
        headlines
        if labeller is None
        else headlines.filter(F.col("labeller") == labeller)
    )


def build_news_counts(
    raw_headlines: DataFrame, labeller: str | None = None
) -> DataFrame:
    """Aggregate quarterly sentiment counts. Requires the ticker, date and sentiment columns."""
    return news_quarterly(parse_labeller_headlines(raw_headlines, labeller))


def build_targets(raw_facts: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Build the panel's rows and labels without any feature columns."""
    quarterly_inputs = run_concurrently(
        raw_facts.sparkSession,
        lambda: materialize(build_fundamentals(raw_facts).select(*QUARTER_KEY)),
        lambda: build_excess_returns(raw_prices),
    )
    return outperform_targets(*quarterly_inputs)


def _build_metric_variants(
    raw_facts: DataFrame,
    raw_prices: DataFrame,
    news: DataFrame | None,
    *builders: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Compute the base metrics once for each fundamentals builder in ``builders``.

    The three inputs are aggregated to quarterly grain concurrently, before any are joined.
    """

    def materialize_fundamentals(
        builder: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        return materialize(builder(raw_facts))

    bars, news_counts, *variants = run_concurrently(
        raw_facts.sparkSession,
        lambda: build_bars(raw_prices),
        lambda: None if news is None else materialize(news),
        *(partial(materialize_fundamentals, builder) for builder in builders),
    )
    return [
        compute_base_metrics(fundamentals, bars, news_counts)
        for fundamentals in variants
    ]


def build_metrics(
    raw_facts: DataFrame, raw_prices: DataFrame, news: DataFrame | None = None
) -> DataFrame:
    """Compute the 18 base metrics. ``news`` holds quarterly counts (see ``build_news_counts``)."""
    return _build_metric_variants(raw_facts, raw_prices, news, build_fundamentals)[0]


def build_panel(
    raw_facts: DataFrame,
    raw_prices: DataFrame,
    news: DataFrame | None = None,
    features: Sequence[str] = ALL_FEATURES,
    point_in_time: bool = False,
) -> DataFrame:
    """Build the labelled panel with one column per feature.

    With ``point_in_time``, the rows and labels are the same, but each quarter uses only filings
    available by the end of that quarter.
    """
    builder = build_known_fundamentals if point_in_time else build_fundamentals
    return build_feature_panel(
        *_build_metric_variants(raw_facts, raw_prices, news, builder), features
    )


def build_hindsight_and_pit_panels(
    raw_facts: DataFrame, raw_prices: DataFrame, news: DataFrame | None = None
) -> list[DataFrame]:
    """Build the hindsight and point-in-time panels in one pass over prices and news."""
    builders = build_fundamentals, build_known_fundamentals
    return [
        build_feature_panel(metrics)
        for metrics in _build_metric_variants(raw_facts, raw_prices, news, *builders)
    ]
