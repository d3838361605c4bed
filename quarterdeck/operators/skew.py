"""Skew detection and skew-resistant joins for groups that are too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from quarterdeck.functions.columns import ColumnOrName, quoted
from quarterdeck.runtime import materialize, get_shuffle_partitions

# Groups with at most this many rows are never split.
MIN_SLICE_ROWS_SETTING = "spark.quarterdeck.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000

# A table is broadcast only if its measured size is within this limit.
MAX_BROADCAST_BYTES_SETTING = "spark.quarterdeck.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Slices are hash-partitioned, so they must be much smaller than a partition to balance the load.
_SLICES_PER_TASK = 8

# Cap the task count used to size slices, which bounds the slice boundary and carry-over tables.
_MAX_TASKS = 16_384

_SAMPLES_PER_SLICE = 64
_ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class HotGroups:
    """Skewed groups, each with more rows than the average per task.

    By definition, there are fewer hot groups than tasks.
    """

    group_hash: Column
    hashes: list[int]
    slice_rows: float
    largest_rows: float

    @property
    def contains_row(self) -> Column:
        """Predicate that is true for rows in a hot group."""
        return self.group_hash.isin(self.hashes)

    @property
    def n_slices(self) -> int:
        """Number of slices needed to split the largest group."""
        return math.ceil(self.largest_rows / self.slice_rows)


def is_sampled(row_id: ColumnOrName, fraction: float) -> Column:
    """Return a predicate that samples about ``fraction`` of rows, stable across task retries."""
    return F.xxhash64(row_id) / 2.0**64 + 0.5 <= fraction


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], row_id: ColumnOrName
) -> HotGroups | None:
    """Detect hot groups from a small sample of ``df``, or return ``None`` if there are none.

    The size estimates affect only partitioning, never results. ``row_id`` identifies each row
    within its group.
    """
    spark = df.sparkSession
    n_tasks = min(get_shuffle_partitions(spark), _MAX_TASKS)
    min_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, None) or DEFAULT_MIN_SLICE_ROWS
    )
    fraction = min(1.0, _SAMPLES_PER_SLICE / min_rows)
    group_hash = F.xxhash64(F.lit(0), *keys)

    sample_df = df.filter(is_sampled(row_id, fraction)).select(
        group_hash.alias("group_hash")
    )
    top_groups = (
        sample_df.rollup("group_hash")
        .count()
        .orderBy(F.desc("count"))
        .limit(n_tasks + 1)
    )
    sizes = {group: count / fraction for group, count in top_groups.collect()}
    rows_per_task = sizes.pop(None, 0) / n_tasks
    hashes = [
        group for group, size in sizes.items() if size > max(rows_per_task, min_rows)
    ]
    slice_rows = max(rows_per_task / _SLICES_PER_TASK, min_rows)
    return (
        HotGroups(group_hash, hashes, slice_rows, max(sizes.values()))
        if hashes
        else None
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it is within the broadcast size limit."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(octet_length(to_json({quoted(field.name)})), 0)"
            )
    (size_bytes,) = df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()
    max_bytes = df.sparkSession.conf.get(MAX_BROADCAST_BYTES_SETTING, None)
    return size_bytes <= int(max_bytes or DEFAULT_MAX_BROADCAST_BYTES)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    row_id: ColumnOrName,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key, handling key skew in ``df``.

    Uses a broadcast join if ``lookup_df`` is small enough, and ``salted_join`` otherwise. ``how``
    must be an inner, left, semi or anti join.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, row_id=row_id)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    row_id: ColumnOrName,
) -> DataFrame:
    """Run ``lookup_join`` as a shuffle join, for a lookup table that grows with ``df``.

    Rows with a hot key are salted by ``row_id`` to spread them across tasks, and only the lookup
    rows for hot keys are replicated. Scans ``df`` twice.
    """
    hot_groups = find_hot_groups(df, keys, row_id)
    if hot_groups is None:
        return df.join(lookup_df, list(keys), how)
    n_salts = F.when(hot_groups.contains_row, hot_groups.n_slices).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(row_id), n_salts))
    salted_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")
