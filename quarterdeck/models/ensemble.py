"""Scoring and SHAP explanations for boosted trees stored in a DataFrame.

The table has ``tree_id``, ``weight`` and ``nodes``: one complete tree per row, root first.
Margins and Shapley values are additive across trees, so the model is validated and applied to the
array column ``features`` one size-bounded block of trees at a time. Margins are computed in the
JVM and Shapley values on Arrow batches.
"""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quarterdeck.functions.columns import string_array
from quarterdeck.models.tree_walk import (
    NODES_PER_BLOCK,
    TreeEvaluator,
    split_into_blocks,
)
from quarterdeck.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


class PathCondition(NamedTuple):
    """One feature's bounds on the path to a leaf, and the fraction of training rows within them."""

    above: float = -math.inf
    at_most: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's weighted value, its path conditions keyed by feature index, and its depth."""

    value: float
    conditions: dict[int, PathCondition]
    depth: int


def _is_valid_tree(nodes: Sequence[Row | None]) -> bool:
    """Check that each node has a valid threshold or leaf value and is reached exactly once."""
    unvisited, stack = dict(enumerate(nodes)), [0]
    while stack:
        node = unvisited.pop(stack.pop(), None)
        if node is None:
            return False
        value = node.leaf_value if node.feature is None else node.threshold
        if value is None or math.isnan(value):
            return False
        if node.feature is not None:
            stack += [node.left_pos, node.right_pos]
    return not unvisited


def _iter_leaves(tree: Row, feature_indices: dict[str, int]) -> Iterator[Leaf]:
    """Yield the leaves of a tree. Features missing from the input are treated as a constant 0."""
    if not _is_valid_tree(tree.nodes):
        raise ValueError(f"tree {tree.tree_id} is not a whole binary tree")
    stack = [(tree.nodes[0], {}, 0)]
    while stack:
        node, conditions, depth = stack.pop()
        if node.feature is None:
            yield Leaf(tree.weight * node.leaf_value, conditions, depth)
            continue
        left = tree.nodes[node.left_pos]
        right = tree.nodes[node.right_pos]
        if node.feature not in feature_indices:
            stack.append(
                (left if node.threshold >= 0 else right, conditions, depth + 1)
            )
            continue
        index = feature_indices[node.feature]
        lower, upper, fraction = conditions.get(index, PathCondition())
        cover = (left.cover or 0) + (right.cover or 0)
        left_ratio = (left.cover or 0) / cover if cover else 0.5
        left_cond = PathCondition(
            lower, min(upper, node.threshold), fraction * left_ratio
        )
        right_cond = PathCondition(
            max(lower, node.threshold), upper, fraction * (1 - left_ratio)
        )
        stack.append((left, {**conditions, index: left_cond}, depth + 1))
        stack.append((right, {**conditions, index: right_cond}, depth + 1))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert a batch of equal-length lists to a matrix of shape (n_features, n_rows)."""
    return np.ascontiguousarray(
        features.flatten().to_numpy().reshape(len(features), -1).T
    )


def _evaluate_conditions(leaf: Leaf, feature_matrix: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that satisfy each of the leaf's path conditions."""
    lower, upper, _ = (
        np.array(list(leaf.conditions.values())).reshape(-1, 3).T[:, :, None]
    )
    values = feature_matrix[list(leaf.conditions)]
    return (values > lower) & (values <= upper)


def _compute_shapley_values(
    leaves: Sequence[Leaf], feature_matrix: np.ndarray
) -> np.ndarray:
    """Compute exact path-dependent Shapley values per feature and row.

    Follows Lundberg, Erion and Lee (2018). A leaf contributes its value times one factor per
    feature: 1 or 0 if the feature is in the coalition, and its training fraction otherwise. A
    feature's Shapley value for such a product is an integral over the probability that the other
    features are in the coalition (Owen, 1972). The integrand is a polynomial, so Gauss-Legendre
    quadrature is exact.
    """
    max_conditions = max((len(leaf.conditions) for leaf in leaves), default=0)
    points, weights = np.polynomial.legendre.leggauss(max_conditions // 2 + 1)
    shapley = np.zeros_like(feature_matrix)
    for leaf in leaves:
        fractions = np.array(
            [condition.share for condition in leaf.conditions.values()]
        )[:, None]
        deltas = _evaluate_conditions(leaf, feature_matrix) - fractions
        integral = np.zeros_like(deltas)
        for probability, weight in zip((points + 1) / 2, weights / 2):
            factors = fractions + probability * deltas
            # A factor is 0 only where its delta is also 0, so that quotient never contributes.
            integral += (
                weight * factors.prod(axis=0) / np.where(factors == 0, 1, factors)
            )
        shapley[list(leaf.conditions)] += leaf.value * deltas * integral
    return shapley


def _shapley_column(leaves: Sequence[Leaf]) -> Column:
    def compute_attributions(features: pa.Array) -> pa.Array:
        shapley = _compute_shapley_values(leaves, _to_feature_matrix(features))
        offsets = np.arange(0, shapley.size + 1, len(shapley), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, shapley.T.ravel())

    return F.arrow_udf(compute_attributions, "array<double>")("features")


def to_margin_trees(trees: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert trees to the ``TreeEvaluator`` schema, with leaf values scaled by tree weight."""
    feature_names = string_array(features)

    def convert_node(node: Column) -> Column:
        return F.struct(
            (F.array_position(feature_names, node["feature"]) - 1)
            .cast("int")
            .alias("position"),
            node["threshold"].alias("threshold"),
            node["left_pos"].alias("left"),
            node["right_pos"].alias("right"),
            F.array(F.col("weight") * node["leaf_value"]).alias("worth"),
        )

    return trees.select("tree_id", F.transform("nodes", convert_node).alias("nodes"))


def _with_margin(df: DataFrame, evaluator: TreeEvaluator) -> DataFrame:
    scored = evaluator.with_totals(df).selectExpr(*df.columns, "totals[0] AS margin")
    return scored.selectExpr("*", "1 / (1 + exp(-margin)) AS p_outperf")


def with_logistic_probabilities(df: DataFrame, evaluator: TreeEvaluator) -> DataFrame:
    """Add ``probabilities`` for labels 0 and 1, using an evaluator over ``to_margin_trees``."""
    probabilities_sql = "array(1 - p_outperf, p_outperf) AS probabilities"
    return _with_margin(df, evaluator).selectExpr(*df.columns, probabilities_sql)


class TreeEnsemble:
    """A boosted-tree model of any size over the named elements of the ``features`` array."""

    importances = None

    def __init__(
        self,
        trees: DataFrame,
        features: Sequence[str],
        nodes_per_block: int = NODES_PER_BLOCK,
    ) -> None:
        (n_nodes,) = trees.selectExpr("coalesce(sum(size(nodes)), 0)").first()
        self.features = list(features)
        self._blocks = split_into_blocks(trees, n_nodes, nodes_per_block)
        self._leaves_of = lru_cache(maxsize=1)(self._fetch_leaves)
        self.base_value, depth = 0.0, 0
        for block_id in range(len(self._blocks)):
            for leaf in self._leaves_of(block_id):
                fraction = math.prod(
                    condition.share for condition in leaf.conditions.values()
                )
                self.base_value += fraction * leaf.value
                depth = max(depth, leaf.depth)
        self._walk = TreeEvaluator(
            to_margin_trees(trees, features), n_nodes, depth, 1, nodes_per_block
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, the sum of the weighted leaf values, and its sigmoid ``p_outperf``."""
        return _with_margin(df, self._walk)

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` for labels 0 and 1."""
        return with_logistic_probabilities(df, self._walk)

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``attributions``, one per feature, which sum to the margin minus ``base_value``.

        The running sum is materialized between blocks so that each block can be released.
        """
        df = df.withColumn("attributions", _shapley_column(self._leaves_of(0)))
        for block_id in range(1, len(self._blocks)):
            df = materialize(df).withColumn(
                "_share", _shapley_column(self._leaves_of(block_id))
            )
            running_sum = F.zip_with("attributions", "_share", lambda acc, x: acc + x)
            df = df.withColumn("attributions", running_sum).drop("_share")
        return df

    def _fetch_leaves(self, block_id: int) -> list[Leaf]:
        feature_indices = {name: index for index, name in enumerate(self.features)}
        sorted_trees = sorted(
            self._blocks[block_id].collect(), key=lambda tree: tree.tree_id
        )
        return [
            leaf
            for tree in sorted_trees
            for leaf in _iter_leaves(tree, feature_indices)
        ]
