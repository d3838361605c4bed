"""Plan news search requests, one per listed ticker and date window."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import count, pairwise, takewhile
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.urls import encode_query
from quarterdeck.operators.skew import lookup_join

REQUEST_KEY = ("ticker", "window_start", "window_end")

# A search URL consists of the feed host, this path, the URL-encoded query and the locale.
_SEARCH_PATH = "/rss/search?q="
_SEARCH_LOCALE = "&hl=en-US&gl=US&ceid=US:en"


def _parse_date(name: str, value: date | str) -> date:
    try:
        return value if isinstance(value, date) else date.fromisoformat(value.strip())
    except ValueError as error:
        raise ValueError(
            f"{name} is not a date of the form YYYY-MM-DD: {value!r}"
        ) from error


@dataclass(frozen=True)
class SearchPlan:
    """Configuration of a collection run: the searches to cover and the item limit per response."""

    since: date | str
    until: date | str
    window_months: int = 3
    item_cap: int = 1_000
    ticker_limit: int | None = None
    feed_host: str = "news.feedhub.example"

    def __post_init__(self) -> None:
        object.__setattr__(self, "since", _parse_date("since", self.since))
        object.__setattr__(self, "until", _parse_date("until", self.until))

    def windows(self) -> list[tuple[date, date]]:
        """Split ``since`` to ``until`` (inclusive) into half-open windows at month boundaries."""
        months = count(
            12 * self.since.year + self.since.month - 1, max(1, self.window_months)
        )
        intervals = pairwise(date(month // 12, month % 12 + 1, 1) for month in months)
        end = self.until + timedelta(days=1)
        clamped = (
            (max(start, self.since), min(stop, end)) for start, stop in intervals
        )
        return list(takewhile(lambda window: window[0] < window[1], clamped))

    def tickers(self, symbols: DataFrame) -> DataFrame:
        """Return the distinct tickers to search for, each with its first symbol list position."""
        if self.ticker_limit is not None:
            symbols = symbols.orderBy("list_pos").limit(self.ticker_limit)
        return symbols.groupBy("ticker").agg(F.min("list_pos").alias("list_pos"))


def _is_planned_window(plan: SearchPlan) -> Column:
    window_keys = [f"{start}/{end}" for start, end in plan.windows()]
    return F.concat_ws("/", "window_start", "window_end").isin(window_keys)


def request_plan(symbols: DataFrame, plan: SearchPlan) -> DataFrame:
    """Build one row per planned request, with its search text and URL. Nothing is fetched."""

    def window_literal(start: date, end: date) -> str:
        date_terms = f" after:{start} before:{end}"
        return f"struct(DATE'{start}', DATE'{end}', '{date_terms}', '{quote_plus(date_terms)}')"

    windows = F.expr(
        f"array({', '.join(window_literal(*window) for window in plan.windows())})"
    )
    window_schema = (
        "window_start: date, window_end: date, terms: string, encoded_terms: string"
    )
    url_prefix = F.concat(
        F.lit(f"https://{plan.feed_host}{_SEARCH_PATH}"), encode_query("ticker")
    )
    return (
        plan.tickers(symbols)
        .select("ticker", url_prefix.alias("address"))
        .select("*", F.inline(windows.cast(f"array<struct<{window_schema}>>")))
        .select(
            *REQUEST_KEY,
            F.concat("ticker", "terms").alias("search_text"),
            F.concat("address", "encoded_terms", F.lit(_SEARCH_LOCALE)).alias(
                "request_url"
            ),
        )
    )


def get_completed_requests(ledger: DataFrame) -> DataFrame:
    """Return the distinct request keys recorded in the ledger."""
    return ledger.select(*REQUEST_KEY).distinct()


def pending_requests(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the requests not yet recorded as complete in the ledger."""
    return requests.join(get_completed_requests(ledger), list(REQUEST_KEY), "left_anti")


def filter_planned_payloads(
    payloads: DataFrame, symbols: DataFrame, plan: SearchPlan
) -> DataFrame:
    """Keep the payloads that match a planned request, and add their ticker's ``list_pos``.

    The plan is the cross product of tickers and windows, so the two can be checked independently.
    """
    in_window_df = payloads.filter(_is_planned_window(plan))
    return lookup_join(
        in_window_df, plan.tickers(symbols), ["ticker"], "inner", row_id="payload_id"
    )


def filter_pending_payloads(payloads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep the payloads whose request is not yet recorded as complete in the ledger."""
    completed_df = get_completed_requests(ledger)
    return lookup_join(
        payloads, completed_df, REQUEST_KEY, "left_anti", row_id="payload_id"
    )
