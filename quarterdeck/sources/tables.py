"""Read raw inputs from Parquet tables or CSV files with headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.operators.ordering import with_running_sums
from quarterdeck.operators.skew import lookup_join
from quarterdeck.runtime import materialize, repartition_small_scan
from quarterdeck.sources.csv_layouts import ROW_POSITION_COLUMNS, read_csv_by_name
from quarterdeck.sources.parquet_layouts import read_parquet_by_name


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_payloads(scan_df: DataFrame) -> DataFrame:
    """Apply ``repartition_small_scan`` to search responses before they are parsed."""
    return repartition_small_scan(scan_df, "payload_id", rows_per_task=2_000)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet for downstream jobs and return the stored table."""
    df.write.parquet(path, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_input(
    spark: SparkSession, path: str, row_id: str | None = "line_no"
) -> DataFrame:
    """Read ``path`` as Parquet if it ends in ``.parquet``, otherwise as CSV with headers.

    Files may differ in their columns and column order. File order is the tiebreaker throughout
    the pipeline, so the ``row_id`` column is generated unless every file already has it.
    """
    if path.rstrip("/").endswith(".parquet"):
        file_rows = read_parquet_by_name(spark, path)
    else:
        file_rows = read_csv_by_name(spark, path)
    if row_id and row_id not in file_rows.common_columns:
        return _with_line_numbers(file_rows.rows.drop(row_id), row_id)
    return file_rows.rows.drop(*ROW_POSITION_COLUMNS)


def _with_line_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers, ordered by file name and then by position within the file.

    Spark recomputes file splits on every scan, so the rows are materialized once and numbered from
    that copy. Only the per-split row counts are sorted, which avoids a global sort of the rows.
    """
    df = materialize(df)
    split_key = ["_file", "_split_start"]
    split_stats = df.groupBy(*split_key).agg(
        F.max("_row").alias("_last_row"), F.count("*").alias("_size")
    )
    cumulative_counts = with_running_sums(
        materialize(split_stats), [], [*split_key, "_last_row"], {"_end": "_size"}
    )
    offsets = cumulative_counts.select(
        *split_key, (F.col("_end") - F.col("_last_row")).alias("_shift")
    )
    joined_df = lookup_join(df, offsets, split_key, "inner", row_id="_row")
    return joined_df.withColumn(output_col, F.expr("_row + _shift")).drop(
        *ROW_POSITION_COLUMNS, "_shift"
    )
