"""Token totals by source, language and tokenizer, maintained incrementally with signed deltas.

A batch never recounts the corpus. It writes a negative entry for each count it replaces or deletes
and a positive entry for each incoming count, then adds their sums to the previous totals. Current
counts are bucketed by document id, so a batch reads and rewrites only the buckets it affects.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm.batches import split_text_batches
from quarterdeck.llm.corpus import with_small_arrow_batches, stored, text_or_empty
from quarterdeck.llm.tokenizing import make_counter_provider
from quarterdeck.operators.skew import lookup_join
from quarterdeck.runtime import register_pickle_by_value, small_table
from quarterdeck.sources.files import exists, has_data

register_pickle_by_value(__name__)

GROUP_COLUMNS = ("source", "lang", "tokenizer")

_GROUP_SCHEMA = "source string, lang string, tokenizer string"
COUNT_SCHEMA = f"doc_id long, {_GROUP_SCHEMA}, n_tokens long"
_ENTRY_SCHEMA = f"doc_id long, {_GROUP_SCHEMA}, n_documents long, n_tokens long"
_TOTAL_SCHEMA = f"{_GROUP_SCHEMA}, n_documents long, n_tokens long"
_COMMIT_SCHEMA = "version long, batch_id string, folder string, buckets array<string>"


def count_tokens(documents: DataFrame, tokenizer_files: dict[str, str]) -> DataFrame:
    """Count the tokens in each document with each named tokenizer.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens``. A null text has zero
    tokens. Every input row is counted, including duplicates and rows with a null id. Texts are
    read once and never truncated, regardless of the number of tokenizers. Other columns are
    ignored, and empty input returns no rows.
    """
    if not tokenizer_files:
        raise ValueError("name at least one tokenizer")
    key_columns = [
        F.col("doc_id").cast("long"),
        *(F.col(name).cast("string") for name in GROUP_COLUMNS[:2]),
    ]
    texts = with_small_arrow_batches(documents).select(
        *key_columns, text_or_empty().alias("text")
    )
    get_counter = make_counter_provider(
        documents.sparkSession, tokenizer_files.values()
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            keys = batch.drop_columns("text")
            for tokenizer_name, n_tokens in zip(
                tokenizer_files, get_counter().count(batch["text"])
            ):
                with_tokenizer = keys.append_column(
                    "tokenizer", pa.repeat(tokenizer_name, len(keys))
                )
                yield with_tokenizer.append_column(
                    "n_tokens", pa.array(n_tokens, pa.int64())
                )

    return texts.mapInArrow(count_partition, COUNT_SCHEMA)


def estimate_tokens(
    documents: DataFrame, tokenizer: str, chars_per_token: float = 4
) -> DataFrame:
    """Estimate ``count_tokens`` output from ``n_chars``, for use until the texts are tokenized."""
    n_tokens = F.ceil(F.col("n_chars") / chars_per_token).alias("n_tokens")
    return documents.select(
        "doc_id", *GROUP_COLUMNS[:2], F.lit(tokenizer).alias("tokenizer"), n_tokens
    )


def _null_safe_doc_key() -> Column:
    """Wrap ``doc_id`` in a struct so that null ids compare as equal."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("document")


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]


def _net_by_key(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum signed deltas by key, dropping keys that net to zero."""
    return (
        deltas.groupBy(*keys).agg(*_sums()).filter("n_documents != 0 OR n_tokens != 0")
    )


def _build_reversal_entries(existing: DataFrame, change_keys: DataFrame) -> DataFrame:
    """Negate the replaced or deleted counts; a null ``version`` matches every tokenizer."""
    affected_docs = change_keys.groupBy("document").agg(
        F.collect_set("version").alias("revised"),
        F.bool_or(F.isnull("version")).alias("is_deleted"),
    )
    keyed_existing = existing.select("*", _null_safe_doc_key())
    return (
        lookup_join(
            keyed_existing, affected_docs, ["document"], "inner", row_id="source"
        )
        .filter(
            F.col("is_deleted") | F.array_contains("revised", F.struct("tokenizer"))
        )
        .select("doc_id", *GROUP_COLUMNS, -F.col("n_documents"), -F.col("n_tokens"))
    )


@dataclass(frozen=True)
class TokenLedger:
    """Ledger entries and totals stored under ``folder``, for one writer and concurrent readers.

    Each batch writes to a new subfolder and then appends one row to the commit log. The batch is
    visible only once that row exists, so a partially written batch has no effect and is safe to
    retry. ``n_buckets`` is fixed permanently by the first batch.
    """

    spark: SparkSession
    folder: str
    n_buckets: int = 64

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if ``batch_id`` is already committed.

        ``counts`` has the schema of ``count_tokens`` and is upserted on ``doc_id`` and
        ``tokenizer``: it inserts new documents and replaces the count, source or language of
        existing ones. Rows with the same id within a batch are all counted. ``deleted`` holds the
        ``doc_id`` of documents to remove for every tokenizer; unknown ids are ignored, and an id
        that is also in ``counts`` is reinserted. Null is a valid id, source or language, and a
        null count is treated as zero.
        """
        if not self._commits().filter(F.col("batch_id") == batch_id).isEmpty():
            return False
        last_commit = self._last_commit()
        batch_dir = f"batch-{last_commit.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        incoming, change_keys = self._requests(counts, deleted)
        bucket = F.pmod(
            F.xxhash64(_null_safe_doc_key()), F.lit(len(last_commit.buckets))
        ).alias("bucket")
        bucket_ids = [
            i
            for (i,) in change_keys.select("document.*")
            .select(bucket)
            .distinct()
            .collect()
        ]
        existing = self._empty(_ENTRY_SCHEMA)
        deltas = incoming
        if paths := [
            f"{self.folder}/{last_commit.buckets[i]}"
            for i in bucket_ids
            if last_commit.buckets[i]
        ]:
            existing = self.spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)
            deltas = incoming.union(_build_reversal_entries(existing, change_keys))

        net_deltas = _net_by_key(deltas, "doc_id", *GROUP_COLUMNS)
        entries = stored(net_deltas, "entries", f"{self.folder}/{batch_dir}/entries")
        totals = _net_by_key(
            self._totals(last_commit).unionByName(entries.drop("doc_id")),
            *GROUP_COLUMNS,
        )
        totals.write.parquet(f"{self.folder}/{batch_dir}/totals")
        updated_counts = _net_by_key(
            existing.union(entries), "doc_id", *GROUP_COLUMNS
        ).select("*", bucket)
        writer = updated_counts.hint("rebalance", "bucket").write.partitionBy("bucket")
        writer.parquet(f"{self.folder}/{batch_dir}/counts")

        bucket_paths = list(last_commit.buckets)
        for bucket_id in bucket_ids:
            bucket_path = f"{batch_dir}/counts/bucket={bucket_id}"
            bucket_paths[bucket_id] = (
                bucket_path
                if exists(self.spark, f"{self.folder}/{bucket_path}")
                else None
            )
        self._record(last_commit.version + 1, batch_id, batch_dir, bucket_paths)
        return True

    def totals(self, version: int | None = None) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` by group as of ``version`` (default: latest)."""
        return self._totals(self._last_commit(version))

    def rollups(self) -> DataFrame:
        """Return each tokenizer's totals by source and language, by each alone, and overall.

        ``level`` distinguishes a rolled-up column from one whose value is null.
        """
        source, lang, tokenizer = GROUP_COLUMNS
        grouping_sets = [
            GROUP_COLUMNS,
            (source, tokenizer),
            (lang, tokenizer),
            (tokenizer,),
        ]
        levels = F.lit(["source and lang", "source", "lang", "all"])
        level = levels[2 * F.grouping(source) + F.grouping(lang)]
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP_COLUMNS)
            .agg(level.alias("level"), *_sums())
        )

    def _requests(
        self, counts: DataFrame | None, deleted: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return a batch's positive entries and the (``document``, ``version``) keys it changes."""
        counts = self._empty(COUNT_SCHEMA) if counts is None else counts
        deleted = self._empty("doc_id long") if deleted is None else deleted
        incoming = counts.select(
            F.col("doc_id").cast("long"),
            *(F.col(name).cast("string") for name in GROUP_COLUMNS),
            F.lit(1).cast("long").alias("n_documents"),
            F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens"),
        )
        incoming = stored(incoming, "counts")
        upsert_keys = incoming.select(
            _null_safe_doc_key(), F.struct("tokenizer").alias("version")
        )
        return incoming, upsert_keys.union(
            deleted.select(_null_safe_doc_key(), F.lit(None))
        )

    def _record(self, *commit: object) -> None:
        commit_df = small_table(self.spark, [commit], _COMMIT_SCHEMA)
        commit_df.coalesce(1).write.parquet(f"{self.folder}/commits", mode="append")

    def _commits(self) -> DataFrame:
        path = f"{self.folder}/commits"
        reader = self.spark.read.schema(_COMMIT_SCHEMA)
        return (
            reader.parquet(path)
            if has_data(self.spark, path)
            else self._empty(_COMMIT_SCHEMA)
        )

    def _last_commit(self, max_version: int | None = None) -> Row:
        commits = self._commits()
        if max_version is not None:
            commits = commits.filter(F.col("version") <= max_version)
        empty_commit = Row(version=0, folder=None, buckets=[None] * self.n_buckets)
        return commits.orderBy(F.desc("version")).first() or empty_commit

    def _totals(self, commit: Row) -> DataFrame:
        if commit.folder is None:
            return self._empty(_TOTAL_SCHEMA)
        path = f"{self.folder}/{commit.folder}/totals"
        return self.spark.read.schema(_TOTAL_SCHEMA).parquet(path)

    def _empty(self, schema: str) -> DataFrame:
        return small_table(self.spark, [], schema)
