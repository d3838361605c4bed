"""Inter-annotator agreement between sentiment labellers on their shared stories."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.sentiment import SENTIMENTS
from quarterdeck.operators.feeds import STORY_KEY
from quarterdeck.operators.ordering import first_per_key


def _count_label_pairs(headlines: DataFrame) -> DataFrame:
    """Return label pairs ``a`` and ``b`` from two labellers, with a partial story ``count``."""
    valid_df = headlines.dropna(subset=STORY_KEY).filter(
        F.col("sentiment").isin(*SENTIMENTS)
    )
    key = [*STORY_KEY, "labeller"]
    labels = first_per_key(
        valid_df.select(*key, "line_no", "sentiment"), key, ["line_no"]
    )
    label_list = F.sort_array(F.collect_list(F.struct("labeller", "sentiment"))).alias(
        "verdicts"
    )
    # Pre-aggregate stories with identical labels before exploding them into pairs.
    pattern_counts = (
        labels.groupBy(*STORY_KEY).agg(label_list).groupBy("verdicts").count()
    )
    exploded_df = pattern_counts.selectExpr("*", "posexplode(verdicts) AS (place, a)")
    remaining_labels_sql = "slice(verdicts, place + 2, size(verdicts))"
    return exploded_df.selectExpr("count", "a", f"explode({remaining_labels_sql}) AS b")


def labeller_agreement(headlines: DataFrame) -> DataFrame:
    """Compute the 3x3 confusion matrix and Cohen's kappa for each pair of labellers.

    Only a labeller's first valid label for each story is used. Kappa is null when the expected
    chance agreement is 1.
    """
    cells = list(product(SENTIMENTS, repeat=2))
    counts = [
        F.expr(
            f"sum(IF(a.sentiment = '{a}' AND b.sentiment = '{b}', count, 0)) AS {a}_{b}"
        )
        for a, b in cells
    ]

    def fraction_sql(label_pairs: list[tuple[str, str]]) -> str:
        return f"({' + '.join(f'{a}_{b}' for a, b in label_pairs)}) / n_shared"

    observed = fraction_sql([(label, label) for label in SENTIMENTS])
    expected = " + ".join(
        f"{fraction_sql([(label, b) for b in SENTIMENTS])} * ({fraction_sql([(a, label) for a in SENTIMENTS])})"
        for label in SENTIMENTS
    )
    stack_args = ", ".join(f"'{a}', '{b}', {a}_{b}" for a, b in cells)
    pair_key = [F.col(f"{side}.labeller").alias(f"labeller_{side}") for side in "ab"]
    matrices = (
        _count_label_pairs(headlines)
        .groupBy(*pair_key)
        .agg(F.sum("count").alias("n_shared"), *counts)
    )
    return matrices.selectExpr(
        "labeller_a",
        "labeller_b",
        f"stack({len(cells)}, {stack_args}) AS (sentiment_a, sentiment_b, n_stories)",
        "n_shared",
        f"{observed} AS agreement",
        f"try_divide({observed} - ({expected}), 1 - ({expected})) AS kappa",
    )
