"""Text cleaning and ticker normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterdeck.functions.columns import ColumnOrName

# The Unicode whitespace characters, followed by the byte-order mark.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
)
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\uFEFF]"

# A run of non-whitespace. Printable ASCII is listed first so it skips the Unicode property lookup.
_WORD_PATTERN = r"[!-~\P{IsWhite_Space}]+"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace and byte-order marks."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def clean_text(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    trimmed = trim(text)
    return F.when(trimmed != "", trimmed)


def clean_ticker(text: ColumnOrName) -> Column:
    """Normalize a ticker to the panel's format: trimmed and uppercased, or null if blank."""
    return F.upper(clean_text(text))


def canonical_ticker(text: ColumnOrName) -> Column:
    """Canonicalize share class notation: ``abc-b``, ``ABC/B`` and ``ABC. B`` become ``ABC.B``."""
    compact = F.upper(F.regexp_replace(text, WHITESPACE_PATTERN, ""))
    dot = F.lit(".")
    return F.replace(F.replace(compact, F.lit("-"), dot), F.lit("/"), dot)


def extract_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, else the empty string."""
    return F.regexp_extract(
        text, rf"\A{WHITESPACE_PATTERN}*+({pattern}){WHITESPACE_PATTERN}*+\z", 1
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize ``text`` on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
