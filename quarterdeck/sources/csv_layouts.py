"""Read CSV files by column name, regardless of each file's column order.

A single distributed pass over the raw lines extracts each file's header and detects multiline
quoted values. If there are none, the files are read as splittable CSV, whatever their size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.headers import ABSENT_FROM, header_key
from quarterdeck.functions.text import trim
from quarterdeck.operators.skew import lookup_join
from quarterdeck.runtime import materialize
from quarterdeck.sources.csv_files import read_csv

ROW_POSITION_COLUMNS = ("_file", "_split_start", "_row")

# An input with more distinct column sets than this is assumed to consist of headerless files.
MAX_COLUMN_SETS = 1_000

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!\s*+")[^,]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def with_row_position(scan_df: DataFrame) -> DataFrame:
    """Normalize column names with ``header_key`` and add columns giving the on-disk row order."""
    position_cols = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    ]
    return scan_df.select("*", *position_cols).toDF(
        *map(header_key, scan_df.columns), *ROW_POSITION_COLUMNS
    )


@dataclass(frozen=True)
class FileRows:
    """Scanned ``rows`` with their position columns, plus the columns common to all files."""

    rows: DataFrame
    common_columns: list[str]

    @classmethod
    def of(cls, scan_df: DataFrame) -> FileRows:
        """Create an instance from a scan whose files all have the same columns."""
        return cls(with_row_position(scan_df), list(map(header_key, scan_df.columns)))


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``_file`` with its ``header`` and a ``spans_lines`` flag for multiline values."""
    lines = with_row_position(spark.read.text(path)).filter("trim(value) != ''")
    return lines.groupBy("_file").agg(
        F.min_by("value", F.struct(*ROW_POSITION_COLUMNS[1:])).alias("header"),
        F.bool_or(_is_incomplete_record("value")).alias("spans_lines"),
    )


def _is_incomplete_record(line_col: str) -> Column:
    return F.col(line_col).contains('"') & ~F.col(line_col).rlike(
        _COMPLETE_RECORD_PATTERN
    )


def collect_column_sets(layouts: DataFrame) -> dict[str, set[str]]:
    """Collect the distinct column sets in ``_names``, each keyed by its first ``_file``."""
    names = F.sort_array(F.array_distinct(F.filter("_names", lambda name: name != "")))
    column_sets = (
        layouts.groupBy(names).agg(F.min("_file")).limit(MAX_COLUMN_SETS + 1).collect()
    )
    if len(column_sets) > MAX_COLUMN_SETS:
        raise ValueError(
            f"the files have over {MAX_COLUMN_SETS} different sets of columns"
        )
    return {file: set(names) for names, file in column_sets}


def read_csv_by_name(spark: SparkSession, path: str) -> FileRows:
    """Read the CSV files at ``path`` by header name, filling missing columns with null.

    A column missing from any file is flagged in its metadata, so a loader that requires it fails
    before any row is read.
    """
    headers = materialize(_read_headers(spark, path))
    has_mixed_headers, is_multiline, max_columns = headers.select(
        (F.min("header") < F.max("header"))
        & ~F.bool_or(_is_incomplete_record("header")),
        F.bool_or("spans_lines"),
        F.max(F.regexp_count("header", F.lit(","))) + 1,
    ).first()
    if not has_mixed_headers:
        return FileRows.of(read_csv(spark, path, multi_line=bool(is_multiline)))

    positional_cols = [f"_{i}" for i in range(max_columns)]
    schema = ", ".join(f"{col_name} string" for col_name in positional_cols)
    parsed_headers = headers.select(
        "_file", F.from_csv("header", schema, {"escape": '"'}).alias("cells")
    )
    names = F.array(
        *[F.lower(trim(f"cells.{col_name}")) for col_name in positional_cols]
    )
    layouts = parsed_headers.select("_file", names.alias("_names"))
    columns_by_file = collect_column_sets(layouts)

    def resolve_column(name: str) -> Column:
        position = F.array_position("_names", name).cast("int") - 1
        missing_from = sorted(
            file for file, columns in columns_by_file.items() if name not in columns
        )
        metadata = {ABSENT_FROM: missing_from} if missing_from else None
        return F.get(F.array(*positional_cols), position).alias(name, metadata=metadata)

    scan_df = with_row_position(
        read_csv(spark, path, schema, multi_line=is_multiline, by_position=True)
    )
    joined_df = lookup_join(
        scan_df, layouts, ["_file"], "inner", row_id=F.struct(*positional_cols)
    )
    all_cols = set.union(*columns_by_file.values())
    common_cols = set.intersection(*columns_by_file.values())
    return FileRows(
        joined_df.select(*map(resolve_column, sorted(all_cols)), *ROW_POSITION_COLUMNS),
        sorted(common_cols),
    )
