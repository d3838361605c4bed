"""Audit how many documents each filter removes at each step of every possible filter order.

Each document is reduced to a bitmask of the filters it fails. Each bitmask maps to one packed
integer with a 64-bit counter for every outcome, step and order. Adding packed integers adds all
counters at once, so the full report for a partition (``part``) is a single sum. Spark counts
documents by partition and bitmask, and each count is multiplied by that bitmask's packed integer.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.columns import quoted
from quarterdeck.llm.corpus import (
    cache_per_worker,
    text_digest,
    text_or_empty,
    flag_exact_duplicates,
)
from quarterdeck.operators.skew import lookup_join
from quarterdeck.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "shapley")

# Seven filters produce 35,280 steps across all orders, and their 128 packed integers take 180 MB.
MAX_FILTERS = 7

# Maps the letters used in ``filter_order`` to the output columns of ``evaluate_text_filters``.
TEXT_FILTERS = {
    "A": "is_short",
    "B": "is_repetitive",
    "C": "is_shouting",
    "D": "has_symbols",
    "E": "is_later_copy",
}

_COUNTER_DTYPE = np.dtype("<i8")
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class PackedCounters:
    """Precomputed per-document counter increments for every bitmask of ``n_filters`` filters."""

    def __init__(self, n_filters: int) -> None:
        self.orders = np.array(list(permutations(range(n_filters))))
        self._shape = (len(OUTCOMES), self.orders.size)
        self._packed = [self._pack(mask) for mask in range(2**n_filters)]

    def _pack(self, mask: int) -> int:
        failed = mask >> self.orders & 1
        n_failed = failed.cumsum(axis=1)
        removed = failed * (n_failed == 1)
        outcomes = {
            "kept": n_failed == 0,
            "removed": removed,
            "redundant": failed - removed,
            "unique_fails": failed * (mask.bit_count() == 1),
            "shapley": np.bincount(self.orders.ravel(), removed.ravel())[self.orders],
        }
        counters = np.array([outcomes[name] for name in OUTCOMES], _COUNTER_DTYPE)
        return int.from_bytes(counters.tobytes(), "little")

    def add_up(
        self, masks: Iterable[int], counts: Sequence[int]
    ) -> dict[str, np.ndarray]:
        """Return each outcome's totals by order and step, given the document count per bitmask.

        A document adds at most the number of orders to any counter. This bound is checked up front,
        so a counter cannot silently overflow into the adjacent one.
        """
        if sum(counts) * len(self.orders) > np.iinfo(_COUNTER_DTYPE).max:
            raise OverflowError(
                f"{sum(counts)} documents are too many for 64-bit counters"
            )
        total = sum(count * self._packed[mask] for mask, count in zip(masks, counts))
        counter_bytes = total.to_bytes(
            math.prod(self._shape) * _COUNTER_DTYPE.itemsize, "little"
        )
        return dict(
            zip(
                OUTCOMES,
                np.frombuffer(counter_bytes, _COUNTER_DTYPE).reshape(self._shape),
            )
        )


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filters`` maps names to failure conditions, and ``filter_order`` joins those names with
    ``separator``. The remaining columns count rows within the partition:

    - ``kept``: rows remaining after the step.
    - ``removed``: rows removed by the step.
    - ``redundant``: rows that fail the step's filter but were removed earlier.
    - ``unique_fails``: rows that fail only the step's filter.
    - one column per entry in ``losses``: rows removed by the step that meet that condition.
    - ``shapley``: the filter's ``removed`` summed over all orders. Dividing by the number of orders
      gives the filter's Shapley value, its average marginal contribution to the removals.

    A null condition is treated as false, and a null ``part`` as the empty string. Duplicate rows
    are counted individually. Only the referenced columns are read, and empty input returns no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {MAX_FILTERS} filters")
    filter_names, losses = list(filters), dict(losses or {})
    loss_names = list(losses)
    metric_names = [*OUTCOMES[:-1], *loss_names, OUTCOMES[-1]]
    get_counters = cache_per_worker(
        df.sparkSession, lambda: PackedCounters(len(filter_names))
    )

    def build_report(group: pa.Table) -> pa.Table:
        parts, masks, row_counts, *loss_counts = (
            column.to_pylist() for column in group.columns
        )
        counts = get_counters().add_up(masks, row_counts)
        counts |= {
            name: get_counters().add_up(masks, n)["removed"]
            for name, n in zip(loss_names, loss_counts)
        }
        orders = [
            separator.join(filter_names[i] for i in order)
            for order in get_counters().orders
        ]
        steps = np.tile(
            np.arange(1, len(filter_names) + 1, dtype=np.int32), len(orders)
        )
        keys = {
            "part": parts[:1] * len(steps),
            "filter_order": np.repeat(orders, len(filter_names)),
        }
        return pa.table(
            {**keys, "step": steps, **{name: counts[name] for name in metric_names}}
        )

    failure_mask = sum(
        F.when(failed, 1 << bit).otherwise(0)
        for bit, failed in enumerate(filters.values())
    )
    mask_counts = df.groupBy(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        failure_mask.alias("mask"),
    ).agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(is_loss).alias(f"n_{i}")
            for i, is_loss in enumerate(losses.values())
        ),
    )
    metrics_ddl = ", ".join(f"{quoted(name)} long" for name in metric_names)
    schema = f"part string, filter_order string, step int, {metrics_ddl}"
    return mask_counts.groupBy("part").applyInArrow(build_report, schema)


def evaluate_text_filters(
    documents: DataFrame,
    part: Column,
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_capital_percent: int = 3,
    symbols: str = "[#$%&*|]",
) -> DataFrame:
    """Return ``doc_id``, ``part`` and a failure flag for each of the ``TEXT_FILTERS``.

    The filters flag too few words, too low a share of distinct words, too high a share of uppercase
    A-Z characters, any match of ``symbols``, and exact duplicates of a document with a smaller id.
    Words are case-sensitive and split on ASCII whitespace. Each text is read once, in full, and
    only its SHA-256 digest is shuffled.

    A null text is treated as empty. Every input row produces an output row. Rows with the same id
    are not duplicates of each other, and rows with a null id are ignored by duplicate detection.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), part.alias("part"), text_or_empty().alias("text")
    )
    n_words = F.size("words").cast("long")
    n_distinct = F.size(F.array_distinct("words"))
    n_chars = F.length("text").cast("long")
    n_uppercase = F.regexp_count("text", F.lit("[A-Z]"))
    flags = texts.withColumn(
        "words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    ).select(
        "doc_id",
        "part",
        (n_words < min_words).alias("is_short"),
        (100 * n_distinct.cast("long") < min_distinct_percent * n_words).alias(
            "is_repetitive"
        ),
        (100 * n_uppercase.cast("long") > max_capital_percent * n_chars).alias(
            "is_shouting"
        ),
        F.col("text").rlike(symbols).alias("has_symbols"),
        text_digest(),
    )
    return flag_exact_duplicates(flags)


def audit_text_filters(
    documents: DataFrame, labels: DataFrame, part: str = "lang"
) -> DataFrame:
    """Run ``audit_filters`` on ``evaluate_text_filters``, adding ``good_lost`` and ``toxic_lost``.

    A document is good if any ``labels`` row with its id has ``quality`` = 1, and toxic if any has
    ``toxic`` = 1.
    """
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("is_good"),
        F.bool_or(F.col("toxic") == 1).alias("is_toxic"),
    )
    flags = evaluate_text_filters(documents, F.col(part))
    joined = lookup_join(
        flags, doc_labels, ["doc_id"], "left", row_id=F.struct(*flags.columns)
    )
    filters = {letter: F.col(name) for letter, name in TEXT_FILTERS.items()}
    losses = {"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")}
    return audit_filters(joined, filters, F.col("part"), losses)
