"""Streaming queries that collect, deduplicate, label and count headlines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterdeck.operators.feeds import STORY_KEY, clean_story_keys
from quarterdeck.operators.labelling import label_by_lexicon
from quarterdeck.operators.lexicon import Lexicon
from quarterdeck.operators.news import news_quarterly
from quarterdeck.operators.requests import SearchPlan
from quarterdeck.plans.collection import collect_new
from quarterdeck.sources.headline_store import HeadlineStore
from quarterdeck.sources.loaders import load_labelled_headlines
from quarterdeck.sources.quarterly_table import QuarterlyTable, replacing
from quarterdeck.sources.tables import repartition_payloads
from quarterdeck.streaming.landing import start_foreach_batch, write_batch

_COUNTS_KEY = ("labeller", "ticker", "quarter")
_COUNTS_SCHEMA = (
    "labeller string, ticker string, quarter date, NewsCount bigint, NewsPos bigint, "
    "NewsNeg bigint, NewsNeu bigint, NewsPosMinusNeg bigint"
)


def collect_stream(
    payloads: DataFrame,
    listings: DataFrame,
    plan: SearchPlan,
    store: HeadlineStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append new stories from each micro-batch, deduplicating against the store itself."""

    def collect_batch(batch: DataFrame, _: int) -> None:
        collect_new(listings, repartition_payloads(batch), plan, store)

    return start_foreach_batch(payloads, collect_batch, store.folder, every)


def dedup_stream(
    headlines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Write each story once, in the first micro-batch that contains it. State never expires.

    ``dropDuplicates`` would shuffle every duplicate of a story to one task, whereas this aggregation
    combines them map-side. A story is new if its earliest and latest batch timestamps are equal.
    """
    with_batch_time = clean_story_keys(headlines).withColumn(
        "batch_time", F.current_timestamp()
    )
    stories = with_batch_time.groupBy(*STORY_KEY).agg(
        F.min("headline_id").alias("headline_id"),
        F.expr("min(batch_time) = max(batch_time) AS is_new"),
    )

    def write_new_stories(updated_stories: DataFrame, batch_id: int) -> None:
        write_batch(updated_stories.filter("is_new").drop("is_new"), folder, batch_id)

    return start_foreach_batch(stories, write_new_stories, folder, every)


def label_stream(
    headlines: DataFrame, lexicon: Lexicon, folder: str, every: str | None = None
) -> StreamingQuery:
    """Label each incoming headline exactly once using the lexicon."""

    def label_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(label_by_lexicon(batch, lexicon), folder, batch_id)

    return start_foreach_batch(headlines, label_batch, folder, every)


def current_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sentiment counts maintained by ``count_stream``."""
    return QuarterlyTable(spark, folder, _COUNTS_SCHEMA).read()


def count_stream(
    labelled: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain sentiment counts per labeller, ticker and quarter. Late data is never dropped."""
    table = QuarterlyTable(labelled.sparkSession, folder, _COUNTS_SCHEMA)
    counts = news_quarterly(load_labelled_headlines(labelled), ["labeller"])

    def upsert_counts(updated_counts: DataFrame, _: int) -> None:
        table.update(updated_counts, partial(replacing, key=_COUNTS_KEY))

    return start_foreach_batch(counts, upsert_counts, folder, every)
