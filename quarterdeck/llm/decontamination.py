"""Benchmark decontamination: detect and drop training documents that overlap a benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.columns import let_bind
from quarterdeck.llm.corpus import exclude_by_row_key, text_or_empty
from quarterdeck.llm.positional_index import PositionalIndex, tokenize_words
from quarterdeck.operators.skew import lookup_join
from quarterdeck.runtime import materialize


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return a string ``item_id`` and ``words`` per sliding window; short items yield just one."""

    def build_windows(words: Column) -> Column:
        width = F.least(F.size(words), F.lit(window_words))
        return F.transform(
            F.sequence(F.lit(0), F.size(words) - width),
            lambda start: F.transform(
                F.sequence(start, start + width - 1), lambda i: words[i]
            ),
        )

    items = benchmark.select(
        F.col("item_id").cast("string"), tokenize_words(text_or_empty()).alias("words")
    )
    exploded_windows = F.explode(
        F.when(F.size("words") > 0, let_bind(F.col("words"), build_windows))
    )
    return items.select("item_id", exploded_windows.alias("words"))


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by at least one match in each document."""
    ordered_window = Window.partitionBy("row_key").orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    n_new_words = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_window)),
        F.lit(0),
    )
    return (
        matches.withColumn("added", n_new_words)
        .groupBy("row_key")
        .agg(F.sum("added").alias("n_hit"))
    )


def _collect_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect the sorted ids of the benchmark items matched in each document."""
    item_phrases = windows.select(F.array_join("words", " ").alias("phrase"), "item_id")
    matched_phrases = matches.select("row_key", "phrase").distinct()
    joined = lookup_join(
        matched_phrases, item_phrases, ["phrase"], "inner", row_id="row_key"
    )
    return joined.groupBy("row_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with ``benchmark`` (item_id, text).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching window), ``item_ids``
    (the matched items, sorted as strings), ``contaminated`` (at least one word and at least
    ``min_percent`` of the words are covered) and ``row_key``. A positive ``slop`` also matches
    windows with up to that many inserted words.

    Every indexed row produces an output row, including duplicates and rows with a null id. Null and
    empty texts have no words, in both documents and items. Duplicate items count once, and an item
    with a null id counts towards ``n_hit`` but is not listed. Texts are never truncated, other
    columns are ignored, an empty index returns no rows, and an empty benchmark matches nothing.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    windows = build_benchmark_windows(benchmark, window_words)
    matches = materialize(index.search(windows, slop))
    hits = _count_matched_words(matches).join(
        _collect_matched_items(matches, windows), "row_key"
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return lookup_join(
        index.documents(), hits, ["row_key"], "left", row_id="row_key"
    ).select(
        "row_key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
        "row_key",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **rule: float
) -> DataFrame:
    """Drop the documents flagged by ``measure_contamination``, which receives ``rule`` as options.

    All columns are preserved, and null and empty texts are kept. Duplicate rows are kept or dropped
    together, any column names are allowed, and empty input returns no rows.
    """
    report = measure_contamination(PositionalIndex.build(documents), benchmark, **rule)
    return exclude_by_row_key(documents, report.filter("contaminated"))
