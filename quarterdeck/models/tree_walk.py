"""Sending rows down trees that are stored as a table, with built-in expressions only.

The table has ``tree_id`` and ``nodes``, root first. A node has the ``position`` of the feature that
it tests (null in a leaf), a ``threshold``, the places of its ``left`` and ``right`` child, and its
``worth``: the numbers that it adds to a row that stops there.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.columns import let_bind
from quarterdeck.runtime import materialize

# A block of trees goes to every task, so its size is bounded: about 25 MB.
NODES_PER_BLOCK = 250_000


def split_into_blocks(
    trees: DataFrame, n_nodes: int, nodes_per_block: int
) -> list[DataFrame]:
    """Trees with ``n_nodes`` in all, dealt into blocks of about ``nodes_per_block``."""
    n_blocks = max(1, math.ceil(n_nodes / nodes_per_block))
    block_of_tree = F.pmod(F.hash("tree_id"), F.lit(n_blocks))
    return [trees.filter(block_of_tree == block) for block in range(n_blocks)]


@dataclass(frozen=True)
class TreeEvaluator:
    """Trees whose nodes are worth ``width`` numbers each, walked for at most ``depth`` splits."""

    trees: DataFrame
    n_nodes: int
    depth: int
    width: int
    nodes_per_block: int = NODES_PER_BLOCK

    def with_totals(self, rows: DataFrame) -> DataFrame:
        """Add ``totals``: the summed worth of the nodes at which the row's ``features`` stop.

        A row goes left if its value is at most the threshold, and a position outside ``features``
        has the value 0. Totals are stored between blocks, so a task never holds more than one.
        """
        first, *others = split_into_blocks(
            self.trees, self.n_nodes, self.nodes_per_block
        )
        rows = self._add(
            first, rows.withColumn("totals", F.array_repeat(F.lit(0.0), self.width))
        )
        for block in others:
            rows = self._add(block, materialize(rows))
        return rows

    def _stop(self, nodes: Column, features: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            value = F.coalesce(F.get(features, node["position"]), F.lit(0.0))
            child = F.when(value <= node["threshold"], node["left"]).otherwise(
                node["right"]
            )
            return F.when(node["position"].isNull(), node).otherwise(nodes[child])

        return F.aggregate(F.array_repeat(F.lit(0), self.depth), nodes[0], descend)

    def _add(self, block: DataFrame, rows: DataFrame) -> DataFrame:
        def walk(features: Column) -> Column:
            def add_tree(so_far: Column, nodes: Column) -> Column:
                worth = self._stop(nodes, features)["worth"]
                return F.zip_with(so_far, worth, lambda total, more: total + more)

            return F.aggregate("_block", "totals", add_tree)

        # A fixed order of the trees gives the same sums, to the last bit, in every run.
        in_order = F.sort_array(F.collect_list(F.struct("tree_id", "nodes")))["nodes"]
        # The optimizer folds columns into the walk. So no row holds a copy of the block, but the
        # features must be bound, or they would be prepared anew at every split.
        rows = rows.withColumn("_block", block.select(in_order).scalar())
        return rows.withColumn("totals", let_bind(F.col("features"), walk)).drop(
            "_block"
        )
