"""Prediction archive partitioned by run, sentiment source and model."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.urls import encode_query
from quarterdeck.runtime import (
    MAX_CONCURRENT_ACTIONS,
    map_concurrently,
    new_scratch_path,
    small_table,
)
from quarterdeck.sources.files import has_data
from quarterdeck.sources.tables import write_table

ARCHIVE_SCHEMA = (
    "run_tag string, news_source string, model_name string, ticker string, quarter date, "
    "score double, next_excess_ret double, y_outperf int"
)


@dataclass(frozen=True)
class RunArchive:
    """Predictions stored as Parquet under ``run=.../source=.../model=...``.

    The partition values are also stored as data columns, so they round-trip as the same strings
    even if they are empty or look numeric.
    """

    spark: SparkSession
    folder: str

    def write_run(self, predictions: DataFrame, run_tag: str) -> None:
        """Overwrite the predictions for one run, leaving other runs untouched."""
        partition_cols = {
            "source": encode_query("news_source"),
            "model": encode_query("model_name"),
        }
        run_df = predictions.filter(F.col("run_tag") == run_tag).withColumns(
            partition_cols
        )
        run_df.write.parquet(
            self._run_folder(run_tag), "overwrite", partitionBy=list(partition_cols)
        )

    def write_runs(self, predictions: DataFrame) -> None:
        """Write every run in ``predictions``, scanning the input only once.

        Rows are staged sorted by run, so each run's write can skip the other runs' files.
        """
        sorted_df = predictions.hint("rebalance", "run_tag").sortWithinPartitions(
            "run_tag"
        )
        staged_df = write_table(sorted_df, new_scratch_path(self.spark, "runs"))
        run_tags = (
            tag for (tag,) in staged_df.select("run_tag").distinct().toLocalIterator()
        )
        for batch in batched(run_tags, MAX_CONCURRENT_ACTIONS):
            map_concurrently(
                self.spark, lambda tag: self.write_run(staged_df, tag), batch
            )

    def read(self, run_tag: str | None = None) -> DataFrame:
        """Read the predictions for ``run_tag``, or for all runs if it is ``None``."""
        path = self.folder if run_tag is None else self._run_folder(run_tag)
        if not has_data(self.spark, path):
            return small_table(self.spark, [], ARCHIVE_SCHEMA)
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )

    def _run_folder(self, run_tag: str) -> str:
        return f"{self.folder}/run={quote_plus(run_tag)}"
