"""Quarantine invalid lines from the raw inputs and reconcile line counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.operators.quarantine import (
    COLUMN_CHECKS,
    find_invalid_lines,
    explode_validation_errors,
)
from quarterdeck.runtime import map_concurrently
from quarterdeck.sources.csv_files import write_reports
from quarterdeck.sources.files import require_empty_folder
from quarterdeck.sources.tables import write_table


def quarantine_inputs(raw_inputs: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Validate raw tables, keyed by their ``COLUMN_CHECKS`` names, and return the invalid values.

    Writes each table's invalid lines as Parquet to ``lines``, the read, kept and dropped counts to
    ``line_counts``, and the error counts by table and column to ``problem_counts``.
    """
    if not raw_inputs:
        raise ValueError("there is no input to check")
    spark = next(iter(raw_inputs.values())).sparkSession
    require_empty_folder(spark, folder)

    def validate_table(name: str) -> tuple[DataFrame, DataFrame]:
        raw_df = raw_inputs[name]
        table_name = F.lit(name).alias("table_name")
        invalid_df = write_table(
            find_invalid_lines(raw_df, COLUMN_CHECKS[name]), f"{folder}/lines/{name}"
        )
        n_read = F.lit(raw_df.count()).cast("long")
        n_dropped = F.count_if("row_dropped")
        counts = invalid_df.select(table_name, n_read, n_read - n_dropped, n_dropped)
        named_counts = counts.toDF("table_name", "n_read", "n_kept", "n_dropped")
        return (
            explode_validation_errors(invalid_df).select(table_name, "*"),
            named_counts,
        )

    results = map_concurrently(spark, validate_table, raw_inputs)
    errors, line_counts = (reduce(DataFrame.union, dfs) for dfs in zip(*results))
    error_counts = errors.groupBy("table_name", "column_name", "problem").count()
    write_reports({"line_counts": line_counts, "problem_counts": error_counts}, folder)
    return errors
