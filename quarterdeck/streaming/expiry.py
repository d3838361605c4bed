"""Streaming deduplication of stories from search responses, with TTL-bounded state.

Event time is the arrival time, ``fetched_at``, so an item's publication date never makes it late.
The state holds a last-seen timestamp per story. Unlike ``dropDuplicatesWithinWatermark``, every
occurrence refreshes it, and a story is evicted once the watermark passes it by ``horizon``. Spark
calls Python once per state key, which costs far more than processing a single story, so stories
are hash-bucketed by digest and the bucket is used as the state key.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarterdeck.functions.urls import unwrap_redirect
from quarterdeck.operators.feeds import STORY_KEY, feed_items, parse_payloads
from quarterdeck.operators.requests import SearchPlan
from quarterdeck.runtime import materialize, register_pickle_by_value
from quarterdeck.streaming.landing import (
    start_foreach_batch,
    read_batch,
    read_batches,
    write_batch,
)

register_pickle_by_value(__name__)

WATERMARK_DELAY = timedelta(minutes=10)

# Timestamps are epoch microseconds, which avoids precision loss and time zone conversion in Python.
_OCCURRENCE_SCHEMA = (
    "title string, url string, arrived long, ticker string, published long"
)
_EVENT_SCHEMA = f"{_OCCURRENCE_SCHEMA}, change int"
_EVENT_COLUMNS = [field.split()[0] for field in _EVENT_SCHEMA.split(",")]
_OCCURRENCE_COLUMNS = _EVENT_COLUMNS[:-1]
_NEVER_EXPIRES = 2**62

# Checkpointed state depends on both values, so they must not change across query restarts.
_N_BUCKETS = 1_024
_STATE_DTYPE = np.dtype([("digest", "S32"), ("last_arrived", "<i8"), ("due_ms", "<i8")])


def _keep_boundary_occurrences(
    horizon: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep each story's first and last occurrence per tumbling window of length ``horizon``.

    Occurrences in between are never emitted and do not affect whether others are. Dropping them
    reduces a hot key (a story present in nearly every response) to a few rows before the shuffle.
    """
    for batch in batches:
        rows = pa.table(batch).sort_by("arrived")
        windowed = rows.select(STORY_KEY).append_column(
            "row", pa.array(range(len(rows)))
        )
        windowed = windowed.append_column(
            "stretch", pc.divide(rows["arrived"], horizon)
        )
        bounds = windowed.group_by([*STORY_KEY, "stretch"]).aggregate(
            [("row", "min_max")]
        )
        first_idx, last_idx = bounds["row_min_max"].combine_chunks().flatten()
        yield from rows.take(
            pa.concat_arrays([first_idx, last_idx]).unique()
        ).to_batches()


def _deduplicate_occurrences(
    horizon: int, occurrences: pd.DataFrame, entries: np.ndarray, watermark_ms: int
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the occurrences to emit and the updated state entries."""
    digests = np.frombuffer(b"".join(occurrences["digest"]), _STATE_DTYPE["digest"])
    unique_digests, inverse = np.unique(
        np.concatenate([entries["digest"], digests]), return_inverse=True
    )
    existing_idx, story_idx = np.split(inverse, [len(entries)])
    updated_entries = np.zeros(len(unique_digests), _STATE_DTYPE)
    updated_entries[existing_idx] = entries
    updated_entries["digest"] = unique_digests

    order = np.lexsort((occurrences["arrived"], story_idx))
    story_idx = story_idx[order]
    arrived = occurrences["arrived"].to_numpy()[order]
    is_first = np.diff(story_idx, prepend=-1) != 0
    is_last = np.diff(story_idx, append=-1) != 0
    is_new = is_first & ~np.isin(story_idx, existing_idx)
    last_arrived = updated_entries["last_arrived"]
    last_arrived[story_idx[is_new]] = arrived[is_new]
    latest = np.maximum(last_arrived[story_idx], arrived)
    previous = np.where(is_first, last_arrived[story_idx], np.roll(latest, 1))
    is_emitted = is_new | (arrived - previous > horizon)

    last_arrived[story_idx[is_last]] = latest[is_last]
    expires_ms = (latest[is_last] + horizon) // 1_000
    updated_entries["due_ms"][story_idx[is_last]] = (
        np.maximum(expires_ms, watermark_ms) + 1
    )
    emitted = {
        name: occurrences[name].to_numpy()[order[is_emitted]]
        for name in _OCCURRENCE_COLUMNS
    }
    return (
        pd.DataFrame({**emitted, "change": is_new[is_emitted].astype(np.int32)}),
        updated_entries,
    )


def _update_bucket_state(
    horizon: int, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a bucket's state and yield its output rows, with ``change`` = 1 for new entries.

    A row with a negative ``change`` is not a story; it carries the number of evicted entries.
    """
    entries = np.frombuffer(state.get[0] if state.exists else b"", _STATE_DTYPE)
    watermark_ms = state.getCurrentWatermarkMs() if horizon < _NEVER_EXPIRES else 0
    if not state.hasTimedOut:
        emitted, entries = _deduplicate_occurrences(
            horizon, pd.concat(chunks), entries, watermark_ms
        )
        yield emitted
    is_expired = entries["due_ms"] < watermark_ms
    if is_expired.any():
        yield pd.DataFrame(
            [(None, None, 0, None, 0, -is_expired.sum())], columns=_EVENT_COLUMNS
        )
    if is_expired.all():
        state.remove()
        return
    state.update((entries[~is_expired].tobytes(),))
    if horizon < _NEVER_EXPIRES:
        state.setTimeoutTimestamp(int(entries["due_ms"][~is_expired].min()))


def expiring_dedup_stream(
    payloads: DataFrame,
    folder: str,
    every: str | None = None,
    horizon: timedelta | None = None,
    allowed_lateness: timedelta = WATERMARK_DELAY,
    feed_host: str = SearchPlan.feed_host,
) -> StreamingQuery:
    """Write each story on its first occurrence, and again after any gap longer than ``horizon``.

    Output rows contain the story's ``title`` and ``url`` plus the ``fetched_at``, ``ticker`` and
    ``ts`` of that occurrence. Occurrences with the same arrival time count once. Responses should
    land in fetch order; one that lags an earlier batch by ``allowed_lateness`` may be dropped.
    Without a horizon, state never expires and no response is treated as late.
    """
    if min(allowed_lateness, timedelta.max if horizon is None else horizon) < timedelta(
        milliseconds=1
    ):
        raise ValueError("the horizon and the lateness must be a millisecond at least")
    horizon_us = (
        _NEVER_EXPIRES if horizon is None else horizon // timedelta(microseconds=1)
    )
    occurrences = feed_items(parse_payloads(payloads)).select(
        "title",
        unwrap_redirect("link", feed_host).alias("url"),
        F.unix_micros("fetched_at").alias("arrived"),
        "ticker",
        F.unix_micros("ts").alias("published"),
    )
    occurrences = occurrences.mapInArrow(
        partial(_keep_boundary_occurrences, horizon_us), _OCCURRENCE_SCHEMA
    )
    dedup_key = F.concat_ws(" ", F.octet_length("title").cast("string"), *STORY_KEY)
    occurrences = occurrences.withColumn("digest", F.unhex(F.sha2(dedup_key, 256)))
    occurrences = occurrences.withColumn(
        "bucket", F.pmod(F.xxhash64("digest"), F.lit(_N_BUCKETS))
    )
    timeout = GroupStateTimeout.NoTimeout
    if horizon is not None:
        with_event_time = occurrences.withColumn(
            "fetched_at", F.timestamp_micros("arrived")
        )
        occurrences = with_event_time.withWatermark(
            "fetched_at", f"{allowed_lateness.total_seconds():f} seconds"
        )
        timeout = GroupStateTimeout.EventTimeTimeout
    events = occurrences.groupBy("bucket").applyInPandasWithState(
        lambda _, chunks, state: _update_bucket_state(horizon_us, chunks, state),
        outputStructType=_EVENT_SCHEMA,
        stateStructType="held binary",
        outputMode="update",
        timeoutConf=timeout,
    )
    return start_foreach_batch(events, partial(_write_events, folder), folder, every)


def _write_events(folder: str, events: DataFrame, batch_id: int) -> None:
    events = materialize(events)
    metrics_folder = f"{folder}/held"
    emitted = events.where("change >= 0").select(
        *STORY_KEY,
        F.timestamp_micros("arrived").alias("fetched_at"),
        "ticker",
        F.timestamp_micros("published").alias("ts"),
    )
    write_batch(emitted, folder, batch_id)
    previous_state_size = (
        batch_id
        and read_batch(events.sparkSession, metrics_folder, batch_id - 1).first().n_held
    )
    counts = events.selectExpr(
        "count_if(change >= 0) AS n_emitted",
        "coalesce(sum(greatest(-change, 0)), 0) AS n_forgotten",
        f"{previous_state_size} + coalesce(sum(change), 0) AS n_held",
    )
    write_batch(counts, metrics_folder, batch_id)


def read_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of stories emitted, evicted and remaining in state for each ``batch``."""
    return read_batches(spark, f"{folder}/held", numbered=True)
