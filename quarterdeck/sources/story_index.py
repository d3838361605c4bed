"""An index of story keys that lets small batches avoid a full scan of the headline store.

Keys are stored in runs: Parquet tables partitioned into buckets by a hash of the story key. New
CSV files are indexed as a new run, and size-tiered compaction keeps the run count low as the store
grows. A catalog maps each file to its run. Entries are written after the run and deleted files are
ignored, so a crash cannot leave the index inconsistent with the store.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.text import clean_ticker
from quarterdeck.operators.feeds import STORY_KEY, clean_story_keys
from quarterdeck.operators.ordering import last_per_key
from quarterdeck.operators.skew import lookup_join
from quarterdeck.runtime import materialize, small_table
from quarterdeck.sources.records import RecordLog

# Approximate bytes of source CSV indexed per bucket, until a run reaches MAX_BUCKETS.
BYTES_PER_BUCKET = 64 * 1024 * 1024
MAX_BUCKETS = 2**16

# Number of runs in one size tier that are compacted into a single run of the next tier.
RUNS_PER_MERGE = 4

_FILE_KEY = ["file_name", "file_size"]
_FILE_SCHEMA = "file_name string, file_size long"
_KEY_SCHEMA = f"{_FILE_SCHEMA}, title string, url string, ticker string"
_CATALOG_SCHEMA = f"{_FILE_SCHEMA}, run string, n_merges int, n_buckets int"
_FILES_PER_STEP = 10_000
_MIN_TIER_BYTES = 1024 * 1024


class IndexRun(NamedTuple):
    """Metadata for a stored table of keys, including the total size of the live files it covers."""

    name: str
    n_merges: int
    n_buckets: int
    n_bytes: int


def _file_key_columns() -> list[Column]:
    return [F.col(f"_metadata.{name}") for name in _FILE_KEY]


def _bucket_column(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*STORY_KEY), F.lit(n_buckets)).cast("int").alias("bucket")


class StoryIndex:
    """An index in ``folder`` over the CSV rows in ``stored_df``, whose files ``listing_df`` lists.

    Opening the index incrementally adds any new files, so each file is parsed only once.
    """

    def __init__(
        self,
        folder: str,
        stored_df: DataFrame,
        listing_df: DataFrame,
        bytes_per_bucket: int = BYTES_PER_BUCKET,
    ) -> None:
        self._spark = stored_df.sparkSession
        self._folder = folder
        self._bytes_per_bucket = bytes_per_bucket
        self._catalogue = RecordLog(self._spark, f"{folder}/catalogue", _CATALOG_SCHEMA)
        latest_entries = last_per_key(self._catalogue.read(), _FILE_KEY, ["n_merges"])
        self._files = materialize(
            listing_df.select(*_file_key_columns()).join(
                latest_entries, _FILE_KEY, "left"
            )
        )

        while (
            unindexed_files := self._files.filter("run IS NULL")
            .limit(_FILES_PER_STEP)
            .collect()
        ):
            file_names = [file.file_name for file in unindexed_files]
            unindexed_df = stored_df.filter(
                F.col("_metadata.file_name").isin(file_names)
            )
            keys_df = unindexed_df.select(
                *_file_key_columns(), *STORY_KEY, clean_ticker("ticker").alias("ticker")
            )
            n_bytes = sum(file.file_size for file in unindexed_files)
            self._add_run(
                clean_story_keys(keys_df),
                F.col("file_name").isin(file_names),
                n_bytes,
                n_merges=0,
            )
        while runs_to_merge := _select_runs_to_merge(runs := self._current_runs()):
            self._add_run(
                self._keys_of(runs_to_merge),
                F.col("run").isin([run.name for run in runs_to_merge]),
                sum(run.n_bytes for run in runs_to_merge),
                1 + max(run.n_merges for run in runs_to_merge),
            )
        self.runs = runs

    def keys(self, stories: DataFrame | None = None) -> DataFrame:
        """Return ``title``, ``url`` and ``ticker``, pruned to the buckets of ``stories`` if given.

        Values are trimmed, and titles and URLs are never blank. Duplicates are not removed.
        """
        max_buckets = max((run.n_buckets for run in self.runs), default=1)
        buckets = None
        if stories is not None and max_buckets > 1:
            buckets = [
                bucket
                for (bucket,) in stories.select(_bucket_column(max_buckets))
                .distinct()
                .collect()
            ]
        return self._keys_of(self.runs, buckets).drop(*_FILE_KEY)

    def superseded(self) -> DataFrame:
        """Return the ``path`` of each obsolete run. Deleting them is left to the caller."""
        obsolete_runs = (
            self._catalogue.read().select("run").subtract(self._files.select("run"))
        )
        return obsolete_runs.select(
            F.concat(F.lit(f"{self._folder}/runs/"), "run").alias("path")
        )

    def _current_runs(self) -> list[IndexRun]:
        """Collect the live runs. Compaction limits them to a few per size tier."""
        run_sizes = self._files.groupBy("run", "n_merges", "n_buckets").sum("file_size")
        return sorted(IndexRun(*row) for row in run_sizes.collect())

    def _keys_of(
        self, runs: Sequence[IndexRun], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the keys in ``runs``, optionally pruned to ``buckets``.

        Bucket counts are powers of two, so IDs for the largest count map to any run by modulo.
        """
        run_dfs = [small_table(self._spark, [], _KEY_SCHEMA)]
        for run in runs:
            reader = self._spark.read.schema(f"{_KEY_SCHEMA}, bucket int")
            keys_df = reader.parquet(f"{self._folder}/runs/{run.name}")
            if buckets is not None:
                keys_df = keys_df.filter(
                    F.col("bucket").isin({bucket % run.n_buckets for bucket in buckets})
                )
            run_dfs.append(keys_df.drop("bucket"))
        keys_df = reduce(DataFrame.union, run_dfs)
        live_files = self._files.select(*_FILE_KEY)
        return lookup_join(keys_df, live_files, _FILE_KEY, "left_semi", row_id="url")

    def _add_run(
        self, keys_df: DataFrame, file_filter: Column, n_bytes: int, n_merges: int
    ) -> None:
        """Write ``keys_df`` as a new run and assign the files matching ``file_filter`` to it."""
        run_name = uuid.uuid4().hex
        n_buckets = min(
            2 ** (n_bytes // self._bytes_per_bucket).bit_length(), MAX_BUCKETS
        )
        bucketed_df = keys_df.select("*", _bucket_column(n_buckets)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.partitionBy("bucket").parquet(
            f"{self._folder}/runs/{run_name}"
        )
        entry = {
            "run": F.lit(run_name),
            "n_merges": F.lit(n_merges),
            "n_buckets": F.lit(n_buckets),
        }
        self._catalogue.append(self._files.filter(file_filter).withColumns(entry))
        self._files = self._files.withColumns(
            {
                column: F.when(file_filter, value).otherwise(F.col(column))
                for column, value in entry.items()
            }
        )


def _select_runs_to_merge(runs: Sequence[IndexRun]) -> list[IndexRun]:
    runs_by_tier = defaultdict(list)
    for run in runs:
        relative_size = max(1, run.n_bytes / _MIN_TIER_BYTES)
        runs_by_tier[math.floor(math.log(relative_size, RUNS_PER_MERGE))].append(run)
    return next(
        (
            tier_runs
            for tier_runs in runs_by_tier.values()
            if len(tier_runs) >= RUNS_PER_MERGE
        ),
        [],
    )
