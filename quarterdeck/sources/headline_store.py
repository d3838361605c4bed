"""Storage for collected headlines and the ledger of completed requests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.times import iso_utc, parse_time
from quarterdeck.operators.feeds import STORY_KEY
from quarterdeck.operators.requests import REQUEST_KEY, pending_requests
from quarterdeck.runtime import materialize, small_table
from quarterdeck.sources.csv_files import read_csv, write_csv
from quarterdeck.sources.files import has_data
from quarterdeck.sources.story_index import BYTES_PER_BUCKET, StoryIndex

STORE_SCHEMA = "ticker string, date string, title string, url string"
_REQUEST_SCHEMA = "ticker string, window_start date, window_end date"
LEDGER_SCHEMA = f"{_REQUEST_SCHEMA}, completed_at timestamp"
_FAILURE_SCHEMA = (
    f"{_REQUEST_SCHEMA}, n_attempts bigint, last_status int, reported_at string"
)


def with_story_timestamp(stored_df: DataFrame) -> DataFrame:
    """Return the stored headlines with ``date`` parsed into a ``ts`` timestamp."""
    return stored_df.select("title", "url", "ticker", parse_time("date").alias("ts"))


@dataclass(frozen=True)
class HeadlineStore:
    """A directory with stories as CSV in ``headlines`` and a Parquet request ``ledger``.

    It holds one row per story, or one row per story and ticker if ``per_ticker`` is set.
    """

    spark: SparkSession
    folder: str
    per_ticker: bool = False
    bytes_per_bucket: int = BYTES_PER_BUCKET

    @property
    def key(self) -> tuple[str, ...]:
        """The deduplication key for collected rows."""
        return (*STORY_KEY, "ticker") if self.per_ticker else STORY_KEY

    @property
    def headlines_path(self) -> str:
        """Path to the CSV files with ``ticker``, ``date``, ``title`` and ``url``."""
        return f"{self.folder}/headlines"

    @property
    def ledger_path(self) -> str:
        """Path to the table of completed requests."""
        return f"{self.folder}/ledger"

    def read(self) -> DataFrame:
        """Read the stored rows as strings. The result is empty if the store does not exist yet."""
        return self._csv(self.headlines_path, STORE_SCHEMA)

    def append(self, stories: DataFrame) -> None:
        """Append stories. An empty input is a no-op if the store already exists."""
        if not (has_data(self.spark, self.headlines_path) and stories.isEmpty()):
            self._write(stories, "append")

    def replace(self, stories: DataFrame) -> None:
        """Overwrite the store, truncating the ledger first so it never refers to deleted stories."""
        if has_data(self.spark, self.ledger_path):
            small_table(self.spark, [], LEDGER_SCHEMA).write.parquet(
                self.ledger_path, "overwrite"
            )
        self._write(stories, "overwrite")

    def index(self) -> StoryIndex | None:
        """Refresh and return the story index, or ``None`` if the store does not exist yet."""
        if not has_data(self.spark, self.headlines_path):
            return None
        listing_df = self.spark.read.format("binaryFile").load(self.headlines_path)
        return StoryIndex(
            f"{self.folder}/index", self.read(), listing_df, self.bytes_per_bucket
        )

    def ledger(self) -> DataFrame:
        """Read the completed requests. The result is empty if the ledger does not exist yet."""
        return self._parquet(self.ledger_path, LEDGER_SCHEMA)

    def record(self, requests: DataFrame, checked_files: Sequence[str] = ()) -> None:
        """Mark requests as complete, skipping recorded ones. Their stories must be stored first.

        ``checked_files`` are ledger files known not to contain these requests and are not rescanned.
        """
        unchecked_ledger = (
            self._ledger_without(checked_files) if checked_files else self.ledger()
        )
        new_requests = materialize(
            pending_requests(requests.select(*REQUEST_KEY), unchecked_ledger)
        )
        if not new_requests.isEmpty():
            entries = new_requests.withColumn("completed_at", F.current_timestamp())
            entries.write.parquet(self.ledger_path, "append")

    def report_failures(self, failures: DataFrame) -> None:
        """Append ``filter_failed_requests`` output to the failure log, skipping logged rows."""
        path = f"{self.folder}/failed_requests"
        failure_struct = F.struct(*failures.columns).alias("failure")
        logged_failures = self._csv(path, _FAILURE_SCHEMA).select(failure_struct)
        new_failures = materialize(
            failures.select(failure_struct).join(
                logged_failures, "failure", "left_anti"
            )
        )
        if not (has_data(self.spark, path) and new_failures.isEmpty()):
            reported_at = iso_utc(F.current_timestamp()).alias("reported_at")
            write_csv(new_failures.select("failure.*", reported_at), path, "append")

    def _ledger_without(self, excluded_files: Sequence[str]) -> DataFrame:
        ledger = self.ledger()
        remaining_files = [
            path.rsplit("/", 1)[1]
            for path in set(ledger.inputFiles()) - set(excluded_files)
        ]
        if not remaining_files:
            return small_table(self.spark, [], LEDGER_SCHEMA)
        return ledger.filter(F.col("_metadata.file_name").isin(remaining_files))

    def _write(self, stories: DataFrame, mode: str) -> None:
        output_df = stories.select(
            "ticker", iso_utc("ts").alias("date"), "title", "url"
        )
        write_csv(output_df, self.headlines_path, mode)

    def _csv(self, path: str, schema: str) -> DataFrame:
        if not has_data(self.spark, path):
            return small_table(self.spark, [], schema)
        return read_csv(self.spark, path, schema)

    def _parquet(self, path: str, schema: str) -> DataFrame:
        if not has_data(self.spark, path):
            return small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)
