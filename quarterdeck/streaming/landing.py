"""Streaming sources for raw Parquet landing folders, and helpers for micro-batch output.

No stream sets a watermark on its records' own dates. Historical data arrives one ticker at a time
and restatements arrive years late, so there is no cutoff after which a row can safely be dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

LANDING_SCHEMAS = {
    "feed_payloads": (
        "payload_id bigint, ticker string, window_start date, window_end date, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "headlines": "headline_id bigint, ticker string, published string, title string, url string",
    "labelled_headlines": (
        "line_no bigint, labeller string, ticker string, published string, title string, "
        "url string, sentiment string"
    ),
    "filing_facts": (
        "line_no bigint, ticker string, fact_label string, val string, period_start string, "
        "period_end string, filed string"
    ),
    "price_bars": (
        "line_no bigint, ticker string, bar_time string, close_price string, volume string"
    ),
}


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream, using the named raw table's schema."""
    reader = spark.readStream.schema(LANDING_SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that checkpoints under ``folder``.

    ``every`` is the trigger interval; without it, the query processes all available data and stops.
    Spark replays the last micro-batch after a failure, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{folder}/progress")


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition of ``{folder}/rows``, overwriting it on replay."""
    df.write.parquet(f"{folder}/rows/batch={batch_id}", "overwrite")


def read_batch(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Read a single micro-batch written by ``write_batch``."""
    return spark.read.parquet(f"{folder}/rows/batch={batch_id}")


def read_batches(
    spark: SparkSession, folder: str, through: int | None = None, numbered: bool = False
) -> DataFrame:
    """Read all micro-batches, or only those up to and including batch ``through``.

    The ``batch`` partition column is dropped unless ``numbered`` is set.
    """
    df = spark.read.parquet(f"{folder}/rows")
    df = df if through is None else df.filter(f"batch <= {through}")
    return df if numbered else df.drop("batch")
