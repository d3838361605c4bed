"""Rules that map polarity scores and class probabilities to one of three sentiment labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterdeck.functions.columns import ColumnOrName, as_column
from quarterdeck.functions.numbers import finite_or_null

# The three sentiments in model output order, each with its uppercase aliases.
CLASS_ALIASES = {
    "negative": ("LABEL_0", "NEG", "NEGATIVE"),
    "neutral": ("LABEL_1", "NEU", "NEUTRAL"),
    "positive": ("LABEL_2", "POS", "POSITIVE"),
}
SENTIMENTS = tuple(CLASS_ALIASES)


def map_classes_to_sentiments(
    classes: Sequence[str], class_map: Mapping[str, str] | None = None
) -> list[str]:
    """Map each model class to a sentiment, raising ``ValueError`` if any class is unmapped.

    ``class_map`` takes precedence over the default aliases. For a binary model, ``LABEL_1`` defaults
    to positive.
    """
    default_map = {
        name: sentiment
        for sentiment, aliases in CLASS_ALIASES.items()
        for name in aliases
    }
    if len(classes) == 2:
        default_map["LABEL_1"] = "positive"
    sentiments = [
        (class_map or {}).get(name, default_map.get(name.upper())) for name in classes
    ]
    if unmapped := [
        name
        for name, sentiment in zip(classes, sentiments)
        if sentiment not in SENTIMENTS
    ]:
        raise ValueError(f"map the classes {unmapped} to one of {SENTIMENTS} each")
    return sentiments


def threshold_label(compound: ColumnOrName, threshold: float = 0.05) -> Column:
    """Label scores >= ``threshold`` positive, <= ``-threshold`` negative, and the rest neutral."""
    return _polarity_label(as_column(compound), threshold).otherwise("neutral")


def _polarity_label(compound: Column, threshold: float) -> Column:
    return F.when(compound >= threshold, "positive").when(
        compound <= -threshold, "negative"
    )


def neutral_band_label(
    label: ColumnOrName, score: ColumnOrName, band: float = 0.06
) -> Column:
    """Return neutral if a binary model's score is within ``band`` of 0.5, else its prediction."""
    margin = F.abs(finite_or_null(score) - 0.5)
    polarity = F.when(F.upper(label) == "POSITIVE", "positive").otherwise("negative")
    return F.when(margin <= band, "neutral").when(margin > band, polarity)


def model_class_label(class_name: ColumnOrName) -> Column:
    """Map ``LABEL_0`` to ``LABEL_2`` to their sentiments, and lowercase any other class name."""
    label_map = F.create_map(
        *[
            F.lit(text)
            for i, label in enumerate(SENTIMENTS)
            for text in (f"LABEL_{i}", label)
        ]
    )
    return F.coalesce(F.try_element_at(label_map, class_name), F.lower(class_name))


@dataclass(frozen=True)
class NeutralThresholds:
    """Labels rows from their ``p_negative``, ``p_neutral`` and ``p_positive`` columns.

    A row is neutral if ``p_neutral`` is at least ``minimum`` and exceeds both other probabilities
    by at least ``margin``.
    """

    minimum: float = 0.55
    margin: float = 0.12

    def is_neutral(self) -> Column:
        """Return true where the neutral class meets both thresholds."""
        neutral_margin = F.col("p_neutral") - F.greatest("p_positive", "p_negative")
        return (F.col("p_neutral") >= self.minimum) & (neutral_margin >= self.margin)

    def label(self) -> Column:
        """Return neutral if it meets the thresholds, else the likelier polarity; positive on ties."""
        polarity = F.expr("IF(p_positive >= p_negative, 'positive', 'negative')")
        return F.when(self.is_neutral(), "neutral").otherwise(polarity)


@dataclass(frozen=True)
class Calibration:
    """Strict neutral thresholds, with a lexicon tie-break for low, nearly equal polarity scores."""

    gate: NeutralThresholds = NeutralThresholds(minimum=0.78, margin=0.25)
    clear_side: float = 0.45
    near_tie: float = 0.06
    lexicon_cut: float = 0.08

    def is_undecided(self) -> Column:
        """Return true where the lexicon tie-break applies."""
        is_low_confidence = F.greatest("p_positive", "p_negative") < self.clear_side
        is_tied = F.expr("abs(p_positive - p_negative)") < self.near_tie
        return ~self.gate.is_neutral() & is_low_confidence & is_tied

    def tie_break(self, compound: ColumnOrName) -> Column:
        """Return the lexicon's polarity; null if the score's magnitude is below ``lexicon_cut``."""
        return _polarity_label(as_column(compound), self.lexicon_cut)
