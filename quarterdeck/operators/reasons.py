"""Explain scores by aggregating feature attributions into metric families with readable labels."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.operators.features import get_base_metric

N_FAMILIES_SHOWN = 6
N_REASONS = 3


def with_contributions(
    attributions_df: DataFrame, features: Sequence[str], n: int = N_FAMILIES_SHOWN
) -> DataFrame:
    """Replace the ``attributions`` array with ``contrib``, the top ``n`` families in percent.

    Absolute values are summed, so opposite signs do not cancel, and percentages are relative to
    the total over all features. Rows without a positive, finite total get an empty array.
    """
    terms_by_family = defaultdict(list)
    for position, feature in enumerate(features):
        terms_by_family[get_base_metric(feature)].append(
            f"abs(attributions[{position}])"
        )
    family_totals_sql = ", ".join(
        f"struct('{family}' AS metric, {' + '.join(terms)} AS size)"
        for family, terms in terms_by_family.items()
    )
    ranked_sql = """sort_array(transform(_families, f -> struct(
        -round(100 * f.size / _total, 9) AS place, f.metric, 100 * f.size / _total AS percent
    )))"""
    top_n_sql = (
        f"transform(slice({ranked_sql}, 1, {n}), f -> struct(f.metric, f.percent))"
    )
    contrib_sql = f"IF(_total > 0 AND _total < double('inf'), {top_n_sql}, array())"
    return (
        attributions_df.withColumn("_families", F.expr(f"array({family_totals_sql})"))
        .withColumn(
            "_total", F.expr("aggregate(_families, 0D, (total, f) -> total + f.size)")
        )
        .withColumn("contrib", F.expr(contrib_sql))
        .drop("attributions", "_families", "_total")
    )


def explode_contributions(df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``contrib``. With ``keep_empty``, empty arrays yield a row of ``contrib_rank`` 0."""
    generator = "posexplode_outer" if keep_empty else "posexplode"
    # On a bare column, the optimizer would infer a non-empty filter that recomputes the array.
    exploded_df = df.selectExpr(
        "*", f"{generator}(array_compact(contrib)) AS (_position, _entry)"
    )
    other_cols = [name for name in df.columns if name != "contrib"]
    return exploded_df.selectExpr(
        *other_cols, "coalesce(_position + 1, 0) AS contrib_rank", "_entry.*"
    )


@dataclass(frozen=True)
class Wording:
    """Display text for metrics: the phrase if defined, otherwise the label, otherwise the name."""

    phrases: Mapping[str, str] = field(default_factory=dict)
    labels: Mapping[str, str] = field(default_factory=dict)

    def of(self, metric: Column) -> Column:
        """Return the display text for a metric."""
        lookup = {**self.labels, **self.phrases}
        return F.coalesce(
            *[F.when(metric == name, text) for name, text in lookup.items()], metric
        )

    def of_contributions(self, n: int = N_REASONS) -> Column:
        """Return the display text for the top ``n`` ``contrib`` entries. Ties keep their order."""
        ranked_sql = """sort_array(transform(coalesce(contrib, array()), (entry, place) ->
            struct(-round(coalesce(entry.percent, 0), 9) AS smallness, place, entry.metric)
        ))"""
        return F.transform(
            F.slice(F.expr(ranked_sql), 1, n), lambda entry: self.of(entry["metric"])
        )


# Default plain-language labels for the published metrics, for callers that supply none.
DEFAULT_WORDING = Wording(
    labels={
        "PB": "price against book value",
        "PE": "price against earnings",
        "BookValue": "book value",
        "CapEx": "capital spending",
        "TotalLiabilities": "total liabilities",
        "RelativeReturn": "return against the market",
        "ret_vol_q": "swings in the price",
        "sum_volume": "shares traded in the quarter",
        "avg_volume": "shares traded per day",
        "vol_vol_q": "swings in the shares traded",
        "dollar_vol_mean": "value traded per day",
        "dollar_vol_sum": "value traded in the quarter",
        "Turnover": "how often its shares change hands",
        "NewsCount": "amount of news",
        "NewsPosMinusNeg": "tone of the news",
    }
)


def top_reasons(picks: DataFrame, wording: Wording, n: int = N_REASONS) -> DataFrame:
    """Return the top ``n`` contributing metrics for each picked ticker, with display text."""
    contrib_df = explode_contributions(
        picks.select("ticker", "contrib").dropDuplicates(["ticker"])
    )
    return contrib_df.filter(F.col("contrib_rank") <= n).select(
        "ticker",
        F.col("contrib_rank").alias("reason_rank"),
        "metric",
        wording.of(F.col("metric")).alias("wording"),
    )
