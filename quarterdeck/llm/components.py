"""Connected components of edge lists and of bucketed similar nodes, without enumerating pairs."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.operators.skew import is_sampled, lookup_join, salted_join
from quarterdeck.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

EDGE_SCHEMA = "node long, root long"
EDGES_PER_GROUP = 500_000

_SAMPLES_PER_TILE = 32


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each left/right pair in place; ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a spanning forest linking each node to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, indices[: len(left)], indices[len(left) :])
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _contract_edges(edges: DataFrame, group_key: Column, n_groups: int) -> DataFrame:
    """Partition the edges into ``n_groups`` groups and contract each group to star graphs."""

    def contract_group(group: pa.Table) -> pa.Table:
        return pa.table(
            build_star_edges(group["node"].to_numpy(), group["root"].to_numpy())
        )

    grouped = edges.withColumn("group", F.pmod(group_key, F.lit(n_groups))).groupBy(
        "group"
    )
    return materialize(grouped.applyInArrow(contract_group, EDGE_SCHEMA))


def connected_components(
    edges: DataFrame, links_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Alternates the small-star and large-star steps of Kiveris et al. (2014), which never increase
    the edge count and converge in a logarithmic number of iterations. The small-star step contracts
    groups of about ``links_per_group`` edges at once, and the large-star step is a join that salts
    high-degree nodes.
    """
    edges = materialize(edges.toDF("node", "root").dropna())
    # Hashing both endpoints first spreads a high-degree node across groups and leaves it with at
    # most one edge per group.
    group_key = F.xxhash64("node", "root")
    while (n_groups := math.ceil(edges.count() / links_per_group)) > 1:
        stars = _contract_edges(edges, group_key, n_groups)
        parents = stars.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above"),
            (F.min("root") < F.max("root")).alias("is_torn"),
        )
        joined = materialize(
            salted_join(stars, parents, ["root"], "left", row_id="node")
        )
        if (
            joined.filter("above IS NOT NULL").isEmpty()
            and parents.filter("is_torn").isEmpty()
        ):
            return stars.distinct()
        edges = joined.select("node", F.coalesce("above", "root").alias("root"))
        group_key = F.xxhash64("node")
    return _contract_edges(edges, group_key, 1)


def bucket_components(
    members: DataFrame, build_edges: Callable[[DataFrame], DataFrame], tile_weight: int
) -> DataFrame:
    """Compute ``connected_components`` over all similar nodes that share a bucket.

    ``members`` has ``bucket``, ``node`` and a positive ``weight``. ``build_edges`` takes cells
    (rows with an array of candidate ``nodes``) and returns edges connecting the similar nodes in
    each cell.

    A bucket whose total weight exceeds ``tile_weight`` is hash-partitioned into tiles that are
    processed independently, which connects most of a near-duplicate cluster. Only members outside
    the bucket's largest component by weight are then compared against every other tile, so no edge
    is missed and no task holds more than two tiles.
    """
    skewed_buckets = materialize(_find_skewed_buckets(members, tile_weight))
    if skewed_buckets.isEmpty():
        return connected_components(build_edges(_build_cells(members, F.lit(0))))
    members = lookup_join(members, skewed_buckets, ["bucket"], "left", row_id="node")
    tile_id = _tile_id(F.coalesce("n_tiles", F.lit(1)))
    components = connected_components(build_edges(_build_cells(members, tile_id)))
    tiled = members.filter("n_tiles IS NOT NULL").join(components, "node", "left")
    tiled = materialize(tiled.withColumn("root", F.coalesce("root", "node")))
    return connected_components(
        components.union(build_edges(_build_residual_cells(tiled, tile_weight)))
    )


def _tile_id(n_tiles: Column) -> Column:
    return F.pmod(F.hash("bucket", "node"), n_tiles)


def _find_skewed_buckets(members: DataFrame, tile_weight: int) -> DataFrame:
    """Find buckets that need multiple tiles. A small sample suffices, as tiles only split work."""
    weight_per_sample = tile_weight / _SAMPLES_PER_TILE
    sample = members.filter(is_sampled("node", F.col("weight") / weight_per_sample))
    estimated_weight = F.sum(F.greatest("weight", F.lit(weight_per_sample)))
    tile_counts = sample.groupBy("bucket").agg(
        F.ceil(estimated_weight / tile_weight).alias("n_tiles")
    )
    return tile_counts.filter("n_tiles > 1")


def _build_cells(members: DataFrame, partition_key: Column) -> DataFrame:
    """Return the distinct sets of two or more nodes that share a bucket and ``partition_key``."""
    return (
        members.select(F.xxhash64("bucket", partition_key).alias("cell"), "node")
        .withColumn("size", F.count("*").over(Window.partitionBy("cell")))
        .filter("size > 1")
        .groupBy("cell")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .select("nodes")
        .distinct()
    )


def _build_residual_cells(members: DataFrame, tile_weight: int) -> DataFrame:
    """Build cells pairing members outside a bucket's heaviest component with all its members."""
    component_weights = members.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "root"))["root"].alias("core"),
        F.ceil(F.max("weight") / tile_weight).alias("core_tiles"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias("stray_tiles"),
    )
    residual_buckets = layouts.filter("stray_tiles > 0")
    core_tiles = F.col("core_tiles")
    residual_tiles = F.col("stray_tiles")
    in_core = F.col("root") == F.col("core")
    tile = F.when(in_core, residual_tiles + _tile_id(core_tiles)).otherwise(
        _tile_id(residual_tiles)
    )
    n_partners = F.when(in_core, residual_tiles).otherwise(residual_tiles + core_tiles)
    replicated = lookup_join(
        members, residual_buckets, ["bucket"], "inner", row_id="node"
    ).select(
        "bucket",
        "node",
        tile.alias("tile"),
        F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
    )
    return _build_cells(replicated, F.sort_array(F.array("tile", "partner")))
