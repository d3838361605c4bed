"""Parse raw search responses and extract the stories not yet in the headline store.

Each response is parsed, filtered and capped within its own row, so no shuffle happens until
stories are deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.rss import parse_rss_items
from quarterdeck.functions.text import clean_text, trim
from quarterdeck.functions.times import descending_time_key, parse_feed_time, utc_date
from quarterdeck.functions.urls import unwrap_redirect
from quarterdeck.operators.filtering import drop_null_rows
from quarterdeck.operators.ordering import first_per_key
from quarterdeck.operators.requests import REQUEST_KEY, SearchPlan
from quarterdeck.operators.skew import fits_broadcast

STORY_KEY = ("title", "url")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Replace ``body`` with an array of its valid ``items``, or null for a failed payload.

    A payload succeeds if its status is 200 and its body is well-formed. An item is valid if it
    has a title, a link and a parseable date. ``item_pos`` is assigned before filtering.
    """

    def parse_item(item: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("item_pos"),
            trim(item["title"]).alias("title"),
            trim(item["link"]).alias("link"),
            parse_feed_time(trim(item["pubDate"])).alias("ts"),
        )

    def is_valid(item: Column) -> Column:
        return (item["title"] != "") & (item["link"] != "") & item["ts"].isNotNull()

    raw_items = F.when(F.col("http_status") == 200, parse_rss_items(F.col("body")))
    items = F.filter(F.transform(raw_items, parse_item), is_valid)
    return payloads.withColumn("items", items).drop("body")


def _explode_items(parsed: DataFrame, items: Column) -> DataFrame:
    return parsed.select(*parsed.drop("items").columns, F.inline(items))


def feed_items(parsed: DataFrame) -> DataFrame:
    """Return one row per valid item, keeping the payload columns."""
    # Without the coalesce, the optimizer infers a non-empty filter that re-parses every payload.
    return _explode_items(parsed, F.coalesce("items", F.array()))


def resolve_links(items: DataFrame, feed_host: str) -> DataFrame:
    """Return each distinct link with its resolved URL and item count."""
    links = items.groupBy("link").agg(F.count("*").alias("n_items"))
    return links.select(
        "link", unwrap_redirect("link", feed_host).alias("url"), "n_items"
    )


def window_items(parsed: DataFrame, plan: SearchPlan) -> DataFrame:
    """Select each payload's newest items in its date window, up to the cap, and resolve ``url``."""

    def in_window(item: Column) -> Column:
        day = utc_date(item["ts"])
        return (day >= F.col("window_start")) & (day < F.col("window_end"))

    def with_sort_key(item: Column) -> Column:
        return F.struct(
            descending_time_key(item["ts"]).alias("age"), item.alias("item")
        )

    sorted_items = F.sort_array(
        F.transform(F.filter("items", in_window), with_sort_key)
    )
    capped = _explode_items(parsed, F.slice(sorted_items, 1, plan.item_cap)["item"])
    return capped.withColumn("url", unwrap_redirect("link", plan.feed_host)).drop(
        "link"
    )


def deduplicate_stories(items: DataFrame, key: Sequence[str] = STORY_KEY) -> DataFrame:
    """Keep one row per story, preferring the first listed ticker, then window, then payload.

    Add ``ticker`` to ``key`` to keep one row per story and ticker.
    """
    order = [
        "list_pos",
        "window_start",
        "payload_id",
        descending_time_key("ts"),
        "item_pos",
    ]
    columns = [*STORY_KEY, "ticker", "ts", "window_start"]
    candidates = items.select(*columns, "list_pos", "payload_id", "item_pos")
    return first_per_key(candidates, key, order).select(*columns)


def clean_story_keys(headlines: DataFrame) -> DataFrame:
    """Trim ``title`` and ``url`` and drop the rows where either is blank."""
    trimmed = headlines.withColumns({name: clean_text(name) for name in STORY_KEY})
    return drop_null_rows(trimmed, STORY_KEY)


def filter_new_stories(
    stories: DataFrame,
    stored: DataFrame,
    key: Sequence[str] = STORY_KEY,
    *,
    trimmed: bool = False,
) -> DataFrame:
    """Return the stories whose ``key`` (title and URL by default) matches no stored headline.

    The store is usually far larger than the incoming batch. If the story hashes are small enough
    to broadcast, a semi join prefilters the store so that only likely matches are shuffled.

    ``stories`` is read more than once, so it should be materialized. Set ``trimmed`` if
    ``clean_story_keys`` has already been applied to ``stored``, as it has for index keys.
    """
    existing = stored.select(*key) if trimmed else clean_story_keys(stored.select(*key))
    story_hash = F.xxhash64(*key).alias("story_hash")
    hashes = stories.select(story_hash)
    if fits_broadcast(hashes):
        existing = existing.select("*", story_hash).join(
            F.broadcast(hashes), "story_hash", "left_semi"
        )
    return stories.join(existing.select(*key).distinct(), list(key), "left_anti")


def summarise_requests(parsed: DataFrame) -> DataFrame:
    """Return each request's attempt count, last status, and whether any attempt succeeded."""
    return parsed.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("n_attempts"),
        F.max_by("http_status", "payload_id").alias("last_status"),
        F.bool_or(F.isnotnull("items")).alias("succeeded"),
    )


def filter_failed_requests(outcomes: DataFrame) -> DataFrame:
    """Return the requests for which every attempt failed."""
    return outcomes.filter("NOT succeeded").drop("succeeded")


def ingest_counts(stories: DataFrame) -> DataFrame:
    """Count new stories per ticker and window, per ticker and year, per ticker, and in total."""
    year = F.date_format(utc_date("ts"), "yyyy").alias("year")
    base_counts = stories.groupBy("ticker", "window_start", year).agg(
        F.count("*").alias("n_new")
    )
    stacked = base_counts.selectExpr(
        """stack(4,
            'window', ticker, string(window_start),
            'year', ticker, year,
            'ticker', ticker, '',
            'total', '', ''
        ) AS (grain, ticker, period)""",
        "n_new",
    )
    zero_total = stories.sparkSession.sql("SELECT 'total', '', '', 0L")
    grouped = stacked.union(zero_total).groupBy("grain", "ticker", "period")
    return grouped.agg(F.sum("n_new").alias("n_new"))
