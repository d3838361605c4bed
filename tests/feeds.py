"""Builders for test search responses. All stories and URLs are synthetic."""

from datetime import UTC, date, datetime
from xml.sax.saxutils import escape

from quarterdeck.operators.requests import SearchPlan
from quarterdeck.streaming.landing import LANDING_SCHEMAS

SEARCH_PLAN = SearchPlan("2020-01-01", "2020-06-30")
WINTER, SPRING = SEARCH_PLAN.windows()
PAYLOADS_SCHEMA = LANDING_SCHEMAS["feed_payloads"]
LISTINGS_SCHEMA = "list_pos long, symbol string"


def item(title: str, day: str = "2020-02-01", link: str = "https://a.example/1") -> str:
    tags = f"<title>{escape(title)}</title><link>{link}</link><pubDate>{day}</pubDate>"
    return f"<item>{tags}</item>"


def make_payload(
    payload_id: int,
    ticker: str,
    *items: str,
    window: tuple[date, date] = WINTER,
    status: int = 200,
) -> tuple:
    body = f"<rss><channel><title>Search</title>{''.join(items)}</channel></rss>"
    return (payload_id, ticker, *window, datetime(2021, 1, 1, tzinfo=UTC), status, body)
