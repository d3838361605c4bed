"""Filter rows on columns that are expensive to parse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_null_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of ``required_cols`` is null.

    A plain filter would be pushed below the projection and parse the same text several times.
    This uses a generator instead, which also blocks pushdown of later filters on these columns.
    """
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    generator_sql = (
        f"inline(IF({all_not_null}, array(struct({', '.join(required_cols)})), NULL))"
    )
    other_cols = [name for name in df.columns if name not in required_cols]
    return df.selectExpr(*other_cols, generator_sql).selectExpr(*df.columns)
