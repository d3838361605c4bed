"""Detect redundant features using pairwise rank correlation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.columns import string_array
from quarterdeck.operators.ordering import with_centred_ranks
from quarterdeck.operators.preparation import feature_array
from quarterdeck.operators.screening import RANK_DECIMAL_PLACES
from quarterdeck.runtime import (
    register_pickle_by_value,
    small_table,
    repartition_small_scan,
)

register_pickle_by_value(__name__)

REDUNDANCY_THRESHOLD = 0.95

# Capped because there is one row per feature pair, and redundant pairs are collected to the driver.
MAX_FEATURES = 1_000

_ROWS_PER_TASK = 1_000
_PRODUCT_SCHEMA = "quarter date, a long, b long, ab double, aa double, bb double"


def _build_rank_vectors(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each row's ``quarter`` and array of centred ``ranks``, with 0 for missing values."""
    exploded_values = F.posexplode(feature_array(features)).alias("position", "value")
    values_df = repartition_small_scan(panel, "ticker", _ROWS_PER_TASK).select(
        "ticker", "quarter", exploded_values
    )
    values_df = values_df.filter("value IS NOT NULL").withColumn(
        "value", F.round("value", RANK_DECIMAL_PLACES)
    )
    ranked_df = with_centred_ranks(
        values_df, ["position", "quarter"], {"rank": "value"}, row_id="ticker"
    )
    rank_map = F.map_from_entries(F.collect_list(F.struct("position", "rank"))).alias(
        "known"
    )
    ranks_sql = f"transform(sequence(0, {len(features) - 1}), it -> double(coalesce(known[it], 0)))"
    rank_maps_df = ranked_df.groupBy("ticker", "quarter").agg(rank_map)
    return rank_maps_df.selectExpr(
        "quarter", f"{ranks_sql} AS ranks"
    ).sortWithinPartitions("quarter")


def _sum_rank_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial sums of rank products per quarter and feature pair."""
    for batch in filter(len, batches):
        quarters = batch["quarter"].to_numpy(zero_copy_only=False)
        ranks = batch["ranks"].flatten().to_numpy().reshape(len(batch), -1)
        a, b = np.triu_indices(ranks.shape[1], 1)
        for quarter in np.unique(quarters):
            quarter_ranks = ranks[quarters == quarter]
            gram = quarter_ranks.T @ quarter_ranks
            keys = {"quarter": np.full(len(a), quarter), "a": a, "b": b}
            yield pa.record_batch(
                {**keys, "ab": gram[a, b], "aa": gram[a, a], "bb": gram[b, b]}
            )


def compute_pairwise_correlations(
    panel: DataFrame, features: Sequence[str], threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Summarise the per-quarter rank correlation of every feature pair in a materialized panel.

    ``feature_a`` is the name that sorts first. ``n_quarters`` counts the quarters in which both
    features vary. Missing values get the middle rank, so a sparse feature cannot replace one with
    much wider coverage. A pair ``is_redundant`` if its correlation is at least ``threshold`` in all
    counted quarters, or at most ``-threshold`` in all of them. An empty panel yields no pairs.
    """
    if not 2 <= len(features) <= MAX_FEATURES:
        raise ValueError(f"pairs are formed of 2 to {MAX_FEATURES} features")
    features = sorted(features)
    products_df = _build_rank_vectors(panel, features).mapInArrow(
        _sum_rank_products, _PRODUCT_SCHEMA
    )
    corr = F.expr("try_divide(sum(ab), sqrt(sum(aa) * sum(bb))) AS corr")
    pairs_df = (
        products_df.groupBy("a", "b", "quarter")
        .agg(corr)
        .groupBy("a", "b")
        .agg(
            F.count("corr").alias("n_quarters"),
            F.avg("corr").alias("mean_corr"),
            F.min("corr").alias("min_corr"),
            F.max("corr").alias("max_corr"),
        )
    )
    weakest_corr = F.round(
        F.greatest("min_corr", -F.col("max_corr")), RANK_DECIMAL_PLACES
    )
    return pairs_df.select(
        *(
            F.get(string_array(features), side).alias(f"feature_{side}")
            for side in "ab"
        ),
        *pairs_df.drop("a", "b").columns,
        F.coalesce(weakest_corr >= threshold, F.lit(False)).alias("is_redundant"),
    )


def select_non_redundant_features(
    pairs_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Greedily select features in list order, returning each ``feature`` with an ``is_kept`` flag.

    For a dropped feature, ``stands_in`` is the first selected feature it is redundant with. Only
    selected features can replace others, so redundancy is not transitive: if A-B and B-C are
    redundant but A-C is not, both A and C are kept.
    """
    redundant_pairs = set(
        map(
            frozenset,
            pairs_df.filter("is_redundant")["feature_a", "feature_b"].collect(),
        )
    )
    selected, rows = [], []
    for feature in features:
        replacement = next(
            (other for other in selected if {other, feature} in redundant_pairs), None
        )
        rows.append((feature, replacement is None, replacement))
        if replacement is None:
            selected.append(feature)
    schema = "feature string, is_kept boolean, stands_in string"
    return small_table(pairs_df.sparkSession, rows, schema).coalesce(1)
