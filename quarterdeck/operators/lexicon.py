"""Rule-based sentiment scoring using a lexicon of words, boosters and negators.

The rules follow Hutto and Gilbert (2014), "A Parsimonious Rule-based Model for Sentiment Analysis
of Social Media Text". A small lexicon is inlined in the query plan as a literal, so each row is
scored without a shuffle. A larger one is joined to the tokens.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.columns import ColumnOrName, as_column
from quarterdeck.functions.numbers import finite_or_null
from quarterdeck.functions.text import words
from quarterdeck.operators.skew import lookup_join

# Scoring rule constants.
CAPITALS_EMPHASIS = 0.733
BOOSTER_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT_FACTOR = 0.5
AFTER_BUT_FACTOR = 1.5
EXCLAMATION_EMPHASIS = 0.292
MAX_EXCLAMATIONS = 4
NORMALISATION_ALPHA = 15

MAX_INLINE_BYTES = 2 * 1024 * 1024
_ENTRY_BYTES = 64

# Spark map lookups are linear scans, so the inlined lexicon is hashed into many small maps.
_N_BUCKETS = 4_096
_ENTRY_TYPE = "struct<tone: double, boost: double, factor: double>"


def _hash_bucket(stripped_token: Column) -> Column:
    return F.pmod(F.hash(stripped_token), F.lit(_N_BUCKETS))


def _strip_punctuation(token: Column) -> Column:
    return F.btrim(token, F.lit(string.punctuation))


def _lookup_entries_inline() -> Column:
    """Look up each lowercased token, falling back to its punctuation-stripped form."""
    tokens = F.col("_tokens")
    stripped = F.col("_bare")
    buckets = F.transform(
        stripped, lambda token: F.get("_buckets", _hash_bucket(token))
    )
    return F.transform(
        buckets,
        lambda bucket, i: F.coalesce(bucket[F.lower(tokens[i])], bucket[stripped[i]]),
    )


def _sum_valences() -> Column:
    """Sum the adjusted valences. Requires ``_text``, ``_tokens``, ``_entries`` and ``_but``."""
    preceding = [
        (f"get(_entries, i - {offset})", decay)
        for offset, decay in enumerate(BOOSTER_DECAY, 1)
    ]
    boost = " + ".join(
        f"coalesce({entry}.boost, 0D) * {decay}D" for entry, decay in preceding
    )
    negation = " * ".join(f"coalesce({entry}.factor, 1D)" for entry, _ in preceding)
    has_caps_emphasis = (
        "upper(_tokens[i]) = _tokens[i] AND lower(_tokens[i]) != _tokens[i] "
        r"AND _text RLIKE '\\p{Ll}'"
    )
    emphasis = f"IF({has_caps_emphasis}, {CAPITALS_EMPHASIS}D, 0D)"
    contrast = (
        f"CASE WHEN _but IN (0, i + 1) THEN 1D WHEN i < _but THEN {BEFORE_BUT_FACTOR}D "
        f"ELSE {AFTER_BUT_FACTOR}D END"
    )
    valence = (
        f"(e.tone + sign(e.tone) * ({emphasis} + {boost})) * {negation} * {contrast}"
    )
    valences = f"transform(_entries, (e, i) -> IF(e.tone != 0D, {valence}, 0D))"
    return F.expr(f"coalesce(round(aggregate({valences}, 0D, (a, b) -> a + b), 9), 0D)")


def _apply_exclamation_emphasis(valence: Column) -> Column:
    n_marks = F.octet_length("_text") - F.octet_length(F.replace("_text", F.lit("!")))
    return valence + F.sign(valence) * EXCLAMATION_EMPHASIS * F.least(
        n_marks, F.lit(MAX_EXCLAMATIONS)
    )


class Lexicon:
    """A sentiment lexicon with the columns ``token``, ``kind`` and ``valence``, one row per token."""

    def __init__(
        self, table: DataFrame, max_inline_bytes: int = MAX_INLINE_BYTES
    ) -> None:
        kind = F.col("kind")
        valence = F.coalesce(
            finite_or_null(F.col("valence").try_cast("double")), F.lit(0.0)
        )
        entry = F.struct(
            F.when(kind == "word", valence).otherwise(0.0).alias("tone"),
            F.when(kind == "booster", valence).otherwise(0.0).alias("boost"),
            F.when(kind == "negator", NEGATION_FACTOR).otherwise(1.0).alias("factor"),
        )
        self._entries = table.select("token", entry.alias("entry"))
        (size_bytes,) = table.selectExpr(
            f"sum(octet_length(token) + {_ENTRY_BYTES})"
        ).first()
        self._buckets = (
            self._inlined() if (size_bytes or 0) <= max_inline_bytes else None
        )

    def score(
        self, df: DataFrame, text: ColumnOrName = "title", row_id: str = "headline_id"
    ) -> DataFrame:
        """Add ``compound``, the sentiment score of ``text`` from -1 to 1; 0 if no word matches."""
        tokenized = (
            df.withColumn("_text", as_column(text))
            .withColumn("_tokens", words("_text"))
            .withColumn(
                "_bare",
                F.transform("_tokens", lambda t: _strip_punctuation(F.lower(t))),
            )
        )
        if self._buckets is None:
            matched = self._join_entries(tokenized, row_id)
        else:
            with_buckets = tokenized.withColumn("_buckets", self._buckets)
            matched = with_buckets.withColumn("_entries", _lookup_entries_inline())
        return (
            matched.withColumn("_but", F.array_position("_bare", "but"))
            .withColumn("_tone", _sum_valences())
            .withColumn("_tone", _apply_exclamation_emphasis(F.col("_tone")))
            .withColumn(
                "compound",
                F.expr(f"_tone / sqrt(_tone * _tone + {NORMALISATION_ALPHA})"),
            )
            .select(*df.columns, "compound")
        )

    def _inlined(self) -> Column:
        """Build a literal array of lexicon maps, bucketed by the hash of the stripped token."""
        map_json = F.to_json(
            F.map_from_entries(F.collect_list(F.struct("token", "entry")))
        )
        buckets = self._entries.groupBy(
            _hash_bucket(_strip_punctuation(F.col("token")))
        )
        maps = dict(buckets.agg(map_json).collect())
        lexicon_json = (
            f"[{','.join(maps.get(bucket, 'null') for bucket in range(_N_BUCKETS))}]"
        )
        return F.from_json(F.lit(lexicon_json), f"array<map<string, {_ENTRY_TYPE}>>")

    def _join_entries(self, tokenized: DataFrame, row_id: str) -> DataFrame:
        """Add ``_entries`` by joining each token's lowercased and stripped forms to the lexicon."""
        tokens = tokenized.selectExpr(
            row_id, "posexplode(arrays_zip(_tokens, _bare)) AS (pos, t)"
        )
        variants = tokens.selectExpr(
            row_id,
            "pos",
            "posexplode(array(lower(t._tokens), t._bare)) AS (choice, token)",
        )
        matches = (
            lookup_join(variants, self._entries, ["token"], "inner", row_id=row_id)
            .groupBy(row_id)
            .agg(
                F.expr(
                    "map_from_entries(collect_list((2 * pos + choice, entry))) AS _found"
                )
            )
        )
        entries = (
            "transform(_tokens, (t, i) -> coalesce(_found[2 * i], _found[2 * i + 1]))"
        )
        return tokenized.join(matches, row_id, "left").withColumn(
            "_entries", F.expr(entries)
        )
