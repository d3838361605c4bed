"""Read Parquet files with differing schemas by column name.

A column missing from a file reads as null, just like an all-null column. To distinguish the two,
the files are probed with a sentinel column default that never occurs in real data. Parquet
statistics rule out the sentinel wherever the column exists, so the probe reads only the footer of
a file that has every column.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from quarterdeck.functions.columns import quoted
from quarterdeck.functions.headers import ABSENT_FROM, header_key
from quarterdeck.sources.csv_layouts import (
    ROW_POSITION_COLUMNS,
    FileRows,
    collect_column_sets,
    with_row_position,
)

# Each sentinel is an extreme value for its type.
_MISSING_COLUMN_SENTINELS = {
    "string": r"'\U0010FFFFabsent'",
    "int": str(-(2**31)),
    "bigint": str(-(2**63)),
    "float": "-3.4E38",
    "double": "-1.7E308",
    "date": "'9999-12-29'",
    "timestamp": "'9999-12-29'",
    "timestamp_ntz": "'9999-12-29'",
}


def _get_sentinel_sql(dtype: DataType) -> str | None:
    """Return SQL for the missing-column sentinel, or ``None`` if ``dtype`` has no safe sentinel."""
    if isinstance(dtype, DecimalType):
        value = f"-{'9' * (dtype.precision - dtype.scale)}.{'9' * dtype.scale}BD"
    else:
        value = _MISSING_COLUMN_SENTINELS.get(dtype.simpleString())
    return value and f"CAST({value} AS {dtype.simpleString()})"


def _find_missing_columns(
    spark: SparkSession, path: str, schema: StructType
) -> dict[str, set[str]]:
    """Return each distinct set of missing columns, keyed by the first non-empty file lacking it."""
    sentinels = {
        field.name: sentinel
        for field in schema
        if (sentinel := _get_sentinel_sql(field.dataType))
    }
    if not sentinels:
        return {}
    probe_fields = [
        StructField(name, schema[name].dataType, metadata={"EXISTS_DEFAULT": sentinel})
        for name, sentinel in sentinels.items()
    ]
    is_missing = {
        name: F.col(quoted(name)) == F.expr(sentinel)
        for name, sentinel in sentinels.items()
    }
    missing_names = F.array(
        *(F.when(condition, header_key(name)) for name, condition in is_missing.items())
    )
    probe_df = spark.read.schema(StructType(probe_fields)).parquet(path)
    incomplete_df = probe_df.filter(reduce(or_, is_missing.values()))
    return collect_column_sets(
        incomplete_df.select("_metadata.file_path", missing_names).toDF(
            "_file", "_names"
        )
    )


def read_parquet_by_name(spark: SparkSession, path: str) -> FileRows:
    """Read the Parquet files at ``path`` with their merged schema.

    A string, numeric or date/time column missing from any file is flagged in its metadata, so a
    loader that requires it fails before any row is read. An all-null column is not flagged.
    """
    scan_df = spark.read.parquet(path, mergeSchema=True)
    missing_by_file = _find_missing_columns(spark, path, scan_df.schema)
    missing_from = {
        name: sorted(
            file for file, columns in missing_by_file.items() if name in columns
        )
        for name in map(header_key, scan_df.columns)
    }

    def annotate_column(name: str) -> Column:
        metadata = {ABSENT_FROM: missing_from[name]} if missing_from[name] else None
        return F.col(quoted(name)).alias(name, metadata=metadata)

    annotated_df = with_row_position(scan_df).select(
        *map(annotate_column, missing_from), *ROW_POSITION_COLUMNS
    )
    return FileRows(
        annotated_df, [name for name, files in missing_from.items() if not files]
    )
