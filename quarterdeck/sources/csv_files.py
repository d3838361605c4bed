"""CSV I/O with headers that preserves quotes, commas, newlines, padding, nulls and empty strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.runtime import map_concurrently

# Spark reads both an empty field and "" as null unless nullValue is set to something else. This
# sentinel starts with a Unicode noncharacter, so it cannot collide with real data.
_NULL_SENTINEL = "\ufdd0null"

# Multiline CSV files are not splittable (one task per file), so cap the size of output files.
MAX_ROWS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | None = None,
    *,
    multi_line: bool = True,
    by_position: bool = False,
) -> DataFrame:
    """Read CSV files that share a header. All columns are strings unless ``schema`` is given.

    A header mismatch fails the read unless ``by_position`` is set. Disable ``multi_line`` for
    large files without embedded newlines so that Spark can split them.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=by_position,
        escape='"',
        multiLine=multi_line,
        nullValue=_NULL_SENTINEL,
    )


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to a directory of CSV files with headers."""
    df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(
        *partition_by
    ).csv(
        path,
        mode=mode,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_reports(
    reports: Mapping[str, DataFrame], output_dir: str, partition_by: Sequence[str] = ()
) -> None:
    """Write reports concurrently as CSV, each to a new subdirectory named after the report."""

    def write_report(name: str) -> None:
        write_csv(reports[name], f"{output_dir}/{name}", partition_by=partition_by)

    if reports:
        map_concurrently(
            next(iter(reports.values())).sparkSession, write_report, reports
        )
