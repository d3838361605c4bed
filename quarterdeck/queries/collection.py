"""Queries over planned news search requests and their raw response payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.operators import feeds, requests
from quarterdeck.plans.collection import collect_afresh
from quarterdeck.queries.inputs import SEARCH_PLAN, payloads
from quarterdeck.runtime import materialize, new_scratch_path
from quarterdeck.sources.headline_store import HeadlineStore, with_story_timestamp
from quarterdeck.sources.loaders import load_required_symbols
from quarterdeck.sources.tables import read_table


def _load_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_required_symbols(read_table(spark, data_dir, "listings"))


def _load_planned_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_payloads = payloads(spark, data_dir)
    symbols = _load_symbols(spark, data_dir)
    return feeds.parse_payloads(
        requests.filter_planned_payloads(raw_payloads, symbols, SEARCH_PLAN)
    )


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one news search request per listed ticker and date window."""
    return requests.request_plan(_load_symbols(spark, data_dir), SEARCH_PLAN)


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned requests that no previous run completed."""
    planned = request_plan(spark, data_dir).select(*requests.REQUEST_KEY)
    return requests.pending_requests(
        planned, read_table(spark, data_dir, "fetch_ledger")
    )


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned requests that were attempted but never got a valid response."""
    return feeds.filter_failed_requests(
        feeds.summarise_requests(_load_planned_payloads(spark, data_dir))
    )


def feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful responses into one row per valid feed item."""
    items = feeds.feed_items(feeds.parse_payloads(payloads(spark, data_dir)))
    return items.select("payload_id", "item_pos", "ticker", "title", "link", "ts")


def unwrap_feed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each feed link to the publisher's URL."""
    return feeds.resolve_links(feed_items(spark, data_dir), SEARCH_PLAN.feed_host)


def window_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed items that fall within the date window of their planned request."""
    items = feeds.window_items(_load_planned_payloads(spark, data_dir), SEARCH_PLAN)
    return items.select(
        "payload_id", "item_pos", "ticker", "window_start", "title", "url", "ts"
    )


def _run_collection(spark: SparkSession, data_dir: str, per_ticker: bool) -> DataFrame:
    store = HeadlineStore(spark, new_scratch_path(spark, "store"), per_ticker)
    listings = read_table(spark, data_dir, "listings")
    collect_afresh(listings, payloads(spark, data_dir), SEARCH_PLAN, store)
    return with_story_timestamp(store.read())


def collect_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new headline store from the response payloads and return its contents."""
    return _run_collection(spark, data_dir, per_ticker=False)


def collect_headlines_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new headline store that deduplicates stories per ticker instead of globally."""
    return _run_collection(spark, data_dir, per_ticker=True).select(
        "ticker", "title", "url", "ts"
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stories the payloads add to the stored headlines, at four aggregation levels."""
    items = feeds.window_items(_load_planned_payloads(spark, data_dir), SEARCH_PLAN)
    existing_headlines = read_table(spark, data_dir, "headlines")
    stories = materialize(feeds.deduplicate_stories(items))
    return feeds.ingest_counts(feeds.filter_new_stories(stories, existing_headlines))
