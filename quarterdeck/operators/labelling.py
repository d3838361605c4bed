"""Five strategies for adding ``sentiment`` to stored headlines. None drops or duplicates rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.numbers import finite_or_null
from quarterdeck.functions.sentiment import (
    CLASS_ALIASES,
    Calibration,
    NeutralThresholds,
    model_class_label,
    neutral_band_label,
    threshold_label,
)
from quarterdeck.operators.lexicon import Lexicon


def _explode_valid_scores(title_scores: DataFrame) -> DataFrame:
    """Return one row per ``class_scores`` entry that has a class name and a finite score."""
    entries = title_scores.selectExpr(
        "headline_id", "posexplode(class_scores) AS (pos, entry)"
    )
    is_valid = F.isnotnull("class_name") & F.isnotnull(finite_or_null("score"))
    return entries.select("headline_id", "pos", "entry.*").filter(is_valid)


def _join_to_headlines(headlines: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join one label row per headline, reusing the labels' ``headline_id`` partitioning."""
    return headlines.join(labels, "headline_id", "left")


def class_probabilities(title_scores: DataFrame) -> DataFrame:
    """Return the three class probabilities for each headline with at least one valid score.

    If several entries map to the same class, the last is used. Missing classes default to 0.
    """

    def get_probability(sentiment: str) -> Column:
        match_pos = F.when(
            F.col("class_name").isin(*CLASS_ALIASES[sentiment]), F.col("pos")
        )
        return F.coalesce(F.max_by("score", match_pos), F.lit(0.0)).alias(
            f"p_{sentiment}"
        )

    entries = _explode_valid_scores(title_scores).withColumn(
        "class_name", F.upper("class_name")
    )
    return entries.groupBy("headline_id").agg(*map(get_probability, CLASS_ALIASES))


def label_by_lexicon(
    headlines: DataFrame, lexicon: Lexicon, threshold: float = 0.05
) -> DataFrame:
    """Add the title's ``compound`` score and the sentiment label derived from it."""
    return lexicon.score(headlines).withColumn(
        "sentiment", threshold_label("compound", threshold)
    )


def label_by_neutral_band(
    headlines: DataFrame, title_scores: DataFrame, band: float = 0.06
) -> DataFrame:
    """Label from a binary model's top class and a neutral band; null for unscored headlines."""
    sentiment = F.first(neutral_band_label("binary_label", "binary_score", band))
    return _join_to_headlines(
        headlines, title_scores.groupBy("headline_id").agg(sentiment.alias("sentiment"))
    )


def label_by_top_class(headlines: DataFrame, title_scores: DataFrame) -> DataFrame:
    """Label with a three-class model's most probable class; null for unscored headlines."""
    top_class = F.expr("min_by(class_name, struct(-score, pos))")
    sentiment = model_class_label(top_class).alias("sentiment")
    return _join_to_headlines(
        headlines,
        _explode_valid_scores(title_scores).groupBy("headline_id").agg(sentiment),
    )


def label_by_gate(
    headlines: DataFrame,
    title_scores: DataFrame,
    thresholds: NeutralThresholds = NeutralThresholds(),
) -> DataFrame:
    """Label by applying neutral thresholds to class probabilities; null for unscored headlines."""
    sentiment = thresholds.label().alias("sentiment")
    return _join_to_headlines(
        headlines, class_probabilities(title_scores).select("headline_id", sentiment)
    )


def label_by_calibration(
    headlines: DataFrame,
    title_scores: DataFrame,
    lexicon: Lexicon,
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Label using strict neutral thresholds, scoring only near ties with the lexicon."""
    model_labels = class_probabilities(title_scores).select(
        "headline_id",
        calibration.gate.label().alias("model_label"),
        calibration.is_undecided().alias("is_undecided"),
    )
    scored = lexicon.score(
        _join_to_headlines(headlines, model_labels),
        F.expr("IF(is_undecided, title, NULL)"),
    )
    lexicon_label = F.when(F.col("is_undecided"), calibration.tie_break("compound"))
    sentiment = F.coalesce(lexicon_label, "model_label").alias("sentiment")
    return scored.select(*headlines.columns, sentiment)
