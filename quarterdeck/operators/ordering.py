"""Exact, skew-tolerant window operations over ordered groups.

A plain window sends a whole group to one task. Here a hot (skewed) group is range-partitioned into
slices, each slice gets its own window, and running totals and lag values are propagated across
slice boundaries. If there are no hot groups, a plain window is used.

Every ``order`` is a list of ascending expressions, the last of which is unique within a group.
The ``with_*`` functions read their input more than once, so it should be a scan or materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.columns import ColumnOrName, as_column
from quarterdeck.operators.skew import HotGroups, find_hot_groups, is_sampled
from quarterdeck.runtime import materialize

SortOrder = Sequence[ColumnOrName]

_SAMPLES_PER_SLICE = 16
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _sort_key(order: SortOrder) -> Column:
    """Combine the sort expressions into one comparable struct."""
    return F.struct(
        *[as_column(part).alias(f"part{i}") for i, part in enumerate(order)]
    )


def _with_range_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    hot_groups: HotGroups,
    carried: Column,
) -> DataFrame:
    """Add ``_slice``, the row's range partition index within a hot group, or 0 in other groups.

    Every slice except the last ends at a boundary row chosen from a bounded sample. ``_carried``
    is the value of ``carried`` in the previous slice's boundary row.
    """
    group_key = F.struct(F.lit(0).alias("_any"), *keys)
    sort_key = _sort_key(order)
    candidate = F.struct(sort_key.alias("place"), carried.alias("value"))
    sampled = df.filter(
        is_sampled(order[-1], _SAMPLES_PER_SLICE / hot_groups.slice_rows)
        & hot_groups.contains_row
    )
    evenly_spaced = F.filter(
        F.sort_array(F.collect_list(candidate)),
        lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0,
    )
    boundaries = materialize(
        sampled.groupBy(group_key.alias("_group")).agg(evenly_spaced.alias("_cuts"))
    )

    sliced = df.withColumns(
        {"_group": group_key, "_place": sort_key, "_slice": F.lit(0)}
    )
    sliced = sliced.join(F.broadcast(boundaries), "_group", "left")
    # Binary search over the boundaries, unrolled to stay within whole-stage codegen.
    for power in reversed(range(hot_groups.n_slices.bit_length() + 1)):
        probe_index = f"_slice + {2**power}"
        step = (
            f"IF(get(_cuts, {probe_index} - 1).place < _place, {probe_index}, _slice)"
        )
        sliced = sliced.withColumn("_slice", F.expr(step))
    sliced = sliced.withColumn("_carried", F.expr("get(_cuts, _slice - 1).value"))
    return sliced.drop("_group", "_place", "_cuts")


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sums: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add an inclusive running sum for each entry in ``sums``. The values must be non-null."""

    def add_window_sums(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumns(
            {name: F.sum(value).over(running) for name, value in sums.items()}
        )

    hot_groups = find_hot_groups(df, keys, order[-1])
    if hot_groups is None:
        return add_window_sums(df, keys)

    sliced = _with_range_slices(df, keys, order, hot_groups, carried=F.lit(0)).drop(
        "_carried"
    )
    slice_key = F.struct(*keys, "_slice").alias("_slice_key")
    offset_cols = {name: f"_before_{name}" for name in sums}
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.filter(hot_groups.contains_row)
        .groupBy(*keys, "_slice")
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .select(
            slice_key,
            *[F.sum(name).over(preceding).alias(offset_cols[name]) for name in sums],
        )
    )
    slice_sums = add_window_sums(sliced, [*keys, "_slice"]).select("*", slice_key)
    totals = [
        F.expr(f"{name} + coalesce({offset_cols[name]}, 0) AS {name}") for name in sums
    ]
    return slice_sums.join(F.broadcast(offsets), "_slice_key", "left").select(
        *df.columns, *totals
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return with_running_sums(df, keys, order, {output_col: F.lit(1)})


def with_centred_ranks(
    df: DataFrame, keys: Sequence[str], values: Mapping[str, str], row_id: str
) -> DataFrame:
    """Add a centred rank per entry in ``values``: the group's count of lower minus higher values.

    This equals ``2 * (rank - mean rank)``, with ties given their average rank. It is computed as
    the ascending minus the descending row number, so tied values need not share a task.
    """
    is_skewed = find_hot_groups(df, keys, row_id) is not None
    ranked = df
    for name, value in values.items():
        for rank_col, order in (
            (name, [value, row_id]),
            ("_downwards", [-F.col(value), row_id]),
        ):
            if is_skewed:
                ranked = materialize(with_row_number(ranked, keys, order, rank_col))
            else:
                row_number = F.row_number().over(
                    Window.partitionBy(*keys).orderBy(*order)
                )
                ranked = ranked.withColumn(rank_col, row_number.cast("long"))
        ranked = ranked.withColumn(name, F.col(name) - F.col("_downwards")).drop(
            "_downwards"
        )
    return ranked


def with_lag(
    df: DataFrame, keys: Sequence[str], order: SortOrder, column: str, output_col: str
) -> DataFrame:
    """Add the value of ``column`` in the group's previous row; null in its first row."""
    hot_groups = find_hot_groups(df, keys, order[-1])
    if hot_groups is None:
        return df.withColumn(
            output_col, F.lag(column).over(Window.partitionBy(*keys).orderBy(*order))
        )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    is_slice_start = F.lag(F.lit(True)).over(slice_window).isNull()
    previous = F.when(is_slice_start, F.col("_carried")).otherwise(
        F.lag(column).over(slice_window)
    )
    sliced = _with_range_slices(df, keys, order, hot_groups, carried=F.col(column))
    return sliced.select(*df.columns, previous.alias(output_col))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based int rank in ``rank_col``.

    For small ``k``, Spark applies a window group limit before the shuffle, so each input task
    emits at most ``k`` rows per group. Larger limits use range slices.
    """
    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranked = with_row_number(df, keys, order, rank_col).filter(F.col(rank_col) <= k)
        return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
    if not keys:
        df = df.orderBy(*order).limit(k)
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= k)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, agg_func: Callable
) -> DataFrame:
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(value_struct, _sort_key(order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the last row of each group, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order, F.max_by)
