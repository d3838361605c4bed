"""Tests that window operations and joins give the same results with and without skew handling."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterdeck.operators import ordering
from quarterdeck.operators.quantiles import MAX_BUFFERED_SERIES, exact_quantiles
from quarterdeck.operators.skew import find_hot_groups, fits_broadcast, lookup_join
from quarterdeck.runtime import materialize
from tests.comparing import assert_rows_equal

SCHEMA = "key string, time int, id long, value long"
ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed rows with two hot keys (one null); about half share the same time value."""
    rng = random.Random(1)
    keys = rng.choices(["hot", None, *"abcdefgh"], [10, 6, *[1] * 8], k=1500)
    times = [rng.choice([5, 5, None, rng.randrange(40)]) for _ in keys]
    return [
        (k, t, 2**33 + i, rng.choice([None, i]))
        for i, (k, t) in enumerate(zip(keys, times))
    ]


@pytest.fixture(params=["whole groups", "split groups"])
def either_way(request):
    if request.param == "split groups":
        request.getfixturevalue("as_if_large")


def group_sorted_rows(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-1 if row[1] is None else row[1], row[2])):
        groups[row[0]].append(row)
    return list(groups.values())


def test_running_sums_and_row_numbers(table, rows, either_way):
    sums = {"total": "id", "position": F.lit(1)}
    expected = [
        (*row, total, position)
        for group in group_sorted_rows(rows)
        for position, (row, total) in enumerate(
            zip(group, accumulate(r[2] for r in group)), 1
        )
    ]
    assert_rows_equal(
        ordering.with_running_sums(table(rows, SCHEMA), ["key"], ORDER_COLUMNS, sums),
        expected,
    )


def test_lag_carries_values_and_nulls_across_split_boundaries(table, rows, either_way):
    expected = [
        (*row, group[i - 1][3] if i else None)
        for group in group_sorted_rows(rows)
        for i, row in enumerate(group)
    ]
    assert_rows_equal(
        ordering.with_lag(table(rows, SCHEMA), ["key"], ORDER_COLUMNS, "value", "p"),
        expected,
    )


def test_row_number_without_partition_keys(table, rows, either_way):
    numbered = ordering.with_row_number(
        table(rows, SCHEMA).select("id"), [], ["id"], "position"
    )
    assert_rows_equal(numbered, [(row[2], i) for i, row in enumerate(rows, 1)])


@pytest.mark.parametrize("k", [3, 400])
def test_top_k_per_group(table, rows, as_if_large, configure, k):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", "100")
    expected = [
        (*row, i)
        for group in group_sorted_rows(rows)
        for i, row in enumerate(group[:k], 1)
    ]
    assert_rows_equal(
        ordering.top_k_per_group(
            table(rows, SCHEMA), ["key"], ORDER_COLUMNS, k, "rank"
        ),
        expected,
    )


def test_first_and_last_per_key(table, rows):
    groups = group_sorted_rows(rows)
    assert_rows_equal(
        ordering.first_per_key(table(rows, SCHEMA), ["key"], ORDER_COLUMNS),
        [g[0] for g in groups],
    )
    assert_rows_equal(
        ordering.last_per_key(table(rows, SCHEMA), ["key"], ORDER_COLUMNS),
        [g[-1] for g in groups],
    )


def test_row_number_on_empty_input(table, as_if_large):
    assert_rows_equal(
        ordering.with_row_number(table([], SCHEMA), ["key"], ORDER_COLUMNS, "position"),
        [],
    )


def test_hot_key_is_spread_across_partitions(table, rows, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.enabled", "false")
    df = table(rows, SCHEMA)
    lookup_df = table([("hot", "x")], "key string, name string")
    numbered = ordering.with_row_number(df, ["key"], ORDER_COLUMNS, "position")
    joined = lookup_join(df, lookup_df, ["key"], "left", row_id="id")
    for result in (numbered, joined):
        partition_sizes = Counter(
            row[0] for row in result.select(F.spark_partition_id(), "*").collect()
        )
        assert max(partition_sizes.values()) < 0.25 * len(rows)


def test_find_hot_groups_detects_only_large_groups(table, rows, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "256")
    df = table(rows, SCHEMA)
    assert find_hot_groups(df, ["id"], "id") is None
    hot_groups = find_hot_groups(
        df.filter("key = 'hot' OR id % 100 = 0"), ["key"], "id"
    )
    assert_rows_equal(
        df.filter(hot_groups.contains_row).select("key").distinct(), [("hot",)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(table, rows, either_way, how):
    df = table(rows, SCHEMA)
    lookup_df = table(
        [("hot", "x"), ("a", "y"), ("z", "z"), (None, "n")], "key string, name string"
    )
    joined = lookup_join(df, lookup_df, ["key"], how, row_id="id")
    assert_rows_equal(joined, df.join(lookup_df, "key", how).collect())


def test_fits_broadcast_accounts_for_string_and_array_sizes(table, configure):
    configure("spark.quarterdeck.maxBroadcastBytes", "1000")
    assert fits_broadcast(table([("short", ["a"])], "text string, list array<string>"))
    assert not fits_broadcast(table([("long" * 300,)], "text string"))
    assert not fits_broadcast(table([(["long"] * 300,)], "list array<string>"))


@pytest.mark.parametrize("max_buffered", [MAX_BUFFERED_SERIES, 0])
def test_quantiles_are_exact(table, as_if_large, max_buffered):
    rng = np.random.default_rng(2)
    series = [
        rng.standard_cauchy(30_001),
        rng.integers(0, 3, 9_000).astype(float),
        np.r_[np.zeros(3_000), rng.normal(size=3_000) + 9],
        rng.normal(size=2_001),
        np.array([1.0, 2.0, 3.0, 10.0]),
        np.array([7.0]),
    ]
    values = [(i, v) for i, numbers in enumerate(series) for v in numbers] + [
        (0, None),
        (9, None),
    ]
    df = materialize(table(values, "series int, value double").repartition(7))
    probabilities = [0.0, 0.01, 0.5, 0.501, 0.99]
    actual = exact_quantiles(df, probabilities, max_buffered)
    assert sorted(actual) == list(range(len(series)))
    for i, numbers in enumerate(series):
        assert actual[i].n_values == len(numbers)
        assert actual[i].values == pytest.approx(
            np.quantile(numbers, probabilities), rel=1e-12
        )
