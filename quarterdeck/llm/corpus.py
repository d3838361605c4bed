"""Shared Spark helpers for corpus operators: inputs, row keys, sampling and checkpointing."""

from __future__ import annotations

import gc
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterdeck.llm.batches import (
    WHITESPACE_SPLIT_TABLE,
    offsets_to_group_ids,
    split_words,
    build_vocabulary,
)
from quarterdeck.operators.skew import is_sampled, lookup_join
from quarterdeck.runtime import materialize, new_scratch_path, register_pickle_by_value

register_pickle_by_value(__name__)

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_BITMAP_WORDS = 2**19
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1024 * 1024

State = TypeVar("State")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session, unless already configured, and return ``df``.

    Spark's default keeps several copies of tens of megabytes of text outside the executor's heap.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    return df


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid column name collisions."""
    doc_id = F.col("doc_id").cast("long")
    return with_small_arrow_batches(documents).select(
        doc_id, text_or_empty().alias("text")
    )


def row_key() -> Column:
    """Build a key for joining results back to documents, even when ids are null or duplicated."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``row_key`` and a non-null ``text``."""
    key = row_key().alias("row_key")
    return with_small_arrow_batches(documents).select(
        key, text_or_empty().alias("text")
    )


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select ``row_key`` and all columns, nested in a ``row`` struct to avoid name collisions."""
    return documents.select(row_key().alias("row_key"), F.struct("*").alias("row"))


def exclude_by_row_key(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``excluded``, preserving all columns."""
    keys = materialize(excluded.select("row_key").distinct())
    candidates, unmatched = split_by_bitmap_filter(
        select_keyed_rows(documents), keys, "row_key"
    )
    return (
        candidates.join(keys, "row_key", "left_anti").union(unmatched).select("row.*")
    )


def text_digest() -> Column:
    """Return the SHA-256 hash of the full text as a ``digest`` column."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def flag_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Replace ``digest`` with ``is_later_copy``, true if a row with a smaller id shares it."""
    df = stored(digests, "digests")
    id_bounds = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    duplicates = (
        df.groupBy("digest")
        .agg(*id_bounds)
        .filter("first_id < last_id")
        .drop("last_id")
    )
    joined = lookup_join(df, duplicates, ["digest"], "left", row_id="doc_id")
    is_duplicate = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    return joined.withColumn("is_later_copy", is_duplicate).drop("digest", "first_id")


def split_by_bitmap_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``lookup_df`` and rows where it cannot be.

    Only the former need to be shuffled for a join. The filter is a fixed-size broadcast bitmap, so
    a larger lookup table yields more false positives but never a false negative.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_BITMAP_WORDS)).alias(
        "_word"
    )
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = materialize(
        lookup_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    joined = df.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(may_match).select(*df.columns), joined.filter(
        ~may_match
    ).select(*df.columns)


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Checkpoint a large result to Parquet (in shared scratch by default) and read it back."""
    path = path or new_scratch_path(df.sparkSession, name)
    df.write.option("parquet.block.size", 16 * 1024 * 1024).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can delete the shuffle files of checkpointed results.

    Spark deletes them only after the driver has garbage-collected their plans, which can otherwise
    take half an hour.
    """
    gc.collect()
    spark._jvm.System.gc()


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], State]
) -> Callable[[], State]:
    """Return a getter for tasks that calls ``factory`` lazily and caches the result per worker."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> State:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def sample_balanced_examples(
    labelled: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample up to ``max_rows`` distinct (``text``, ``label``) rows, roughly balanced by label.

    Rows are sampled by a hash of their text, so the result is independent of ids and partitioning.
    Texts are never truncated and total at most ``max_bytes``. Labels with long texts contribute
    fewer rows, but sampling within a label is uniform, except that a text larger than ``max_bytes``
    is never selected. Rows without a label or text are dropped. So are near-duplicates, which would
    make a model overfit to a single text.
    """
    n_bytes = F.octet_length("text")
    df = labelled.filter(F.col("label").isNotNull()).select(
        text_or_empty().alias("text"), "label"
    )
    df = df.filter(n_bytes.between(1, max_bytes))
    totals = F.count("*").alias("n_rows"), F.sum(n_bytes).alias("n_bytes")
    label_stats = materialize(df.groupBy("label").agg(*totals))
    rate = F.least(max_rows / F.col("n_rows"), max_bytes / F.col("n_bytes")) / max(
        1, label_stats.count()
    )
    sort_keys = F.hash("text"), "text", "label"
    sample = (
        lookup_join(df, label_stats, ["label"], "inner", row_id="text")
        .filter(is_sampled("text", rate))
        .select("text", "label")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_rows)
        .withColumn(
            "fits", F.sum(n_bytes).over(Window.orderBy(*sort_keys)) <= max_bytes
        )
        .filter("fits")
        .drop("fits")
        .toArrow()
    )
    return sample.filter(
        _novel_text_mask(*(column.combine_chunks() for column in sample.columns))
    )


def _novel_text_mask(texts: pa.Array, labels: pa.Array) -> np.ndarray:
    """Return False for each text whose word 5-grams mostly occur in earlier same-label texts."""
    words, offsets = split_words(texts, WHITESPACE_SPLIT_TABLE)
    text_ids = offsets_to_group_ids(offsets)
    word_ids = build_vocabulary(words)[1]
    ngram_hashes = build_vocabulary(labels)[1][text_ids].astype(np.int64)
    positions = np.arange(len(text_ids))
    last_positions = offsets[text_ids + 1] - 1
    for shift in range(5):
        ngram_hashes = (
            ngram_hashes * 1_000_003
            + word_ids[np.minimum(positions + shift, last_positions)]
        )
    _, first_seen, ngram_ids = np.unique(
        ngram_hashes, return_index=True, return_inverse=True
    )
    return 2 * np.bincount(
        text_ids, text_ids[first_seen][ngram_ids] == text_ids, len(texts)
    ) >= np.diff(offsets)
