"""A Parquet table partitioned by quarter, with recoverable partition overwrites."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterdeck.runtime import materialize, small_table, repartition_small_scan
from quarterdeck.sources.files import exists, has_data, is_committed, write_text

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def build_quarter_filter(df: DataFrame) -> Column:
    """Build a filter on the quarters in ``df``, using literals to enable partition pruning."""
    return F.col("quarter").isin(
        [q for (q,) in df.select("quarter").distinct().collect()]
    )


def replacing(
    existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df`` on ``key``."""
    return (
        existing_df.join(updates_df, list(key), "left_anti")
        .select(*updates_df.columns)
        .union(updates_df)
    )


@dataclass(frozen=True)
class QuarterlyTable:
    """A single-writer Parquet table stored in ``rows``. Only changed partitions are rewritten.

    The new partition contents are first written in full to ``staged``. If the job fails while
    copying them to the table, ``recover`` completes the copy, so no data is lost.
    """

    spark: SparkSession
    folder: str
    schema: str

    @property
    def path(self) -> str:
        """Path to the table's data files."""
        return f"{self.folder}/rows"

    @property
    def _staged(self) -> str:
        return f"{self.folder}/staged"

    def read(self) -> DataFrame:
        """Read the table. The result is empty before the first update."""
        if not has_data(self.spark, self.path):
            return small_table(self.spark, [], self.schema)
        schema = StructType.fromDDL(self.schema)
        return (
            self.spark.read.schema(schema).parquet(self.path).selectExpr(*schema.names)
        )

    def update(self, updates_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Overwrite the affected quarters with ``merge_fn(their existing rows, updates_df)``."""
        self.recover()
        updates_df = materialize(updates_df)
        self.replace_quarters(
            merge_fn(self.read().filter(build_quarter_filter(updates_df)), updates_df)
        )

    def replace_quarters(self, df: DataFrame) -> None:
        """Overwrite the quarter partitions present in ``df`` with its rows."""
        # Rebalancing keeps a small quarter in one file and splits a large one across many.
        df.hint("rebalance", "quarter").write.parquet(self._staged, "overwrite")
        self._publish()

    def recover(self) -> None:
        """Complete an update that was staged but not marked as published."""
        is_published = exists(self.spark, f"{self._staged}/_PUBLISHED")
        if is_committed(self.spark, self._staged) and not is_published:
            self._publish()

    def _publish(self) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(self._staged)
        staged_df = repartition_small_scan(staged_df, "quarter", rows_per_task=100)
        writer = staged_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", partitionBy="quarter")
        write_text(self.spark, f"{self._staged}/_PUBLISHED", "")
