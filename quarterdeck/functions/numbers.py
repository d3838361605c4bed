"""Numeric helpers that represent missing values as null, never as NaN or infinity."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterdeck.functions.columns import ColumnOrName, as_column
from quarterdeck.functions.text import extract_full_match

NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

# Values equal to this many decimal places rank as ties, so summation order does not affect ranks.
TIE_DECIMAL_PLACES = 12


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and +/-infinity with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def finite_or_null_sql(expression: str) -> str:
    """Return the SQL equivalent of ``finite_or_null``, for wide generated projections."""
    return f"IF(abs({expression}) < double('inf'), {expression}, NULL)"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal such as ``-1.5``, ``.5`` or ``12e3``; null for other text or on overflow."""
    text = as_column(text)
    # Fast path: of the strings the cast accepts, only plain decimals start with 1-9 and end in a
    # digit. Most values have this form and can skip the regex.
    is_plain = text.between("1", ":") & F.substring(text, -1, 1).between("0", "9")
    validated = F.when(is_plain, text).otherwise(
        extract_full_match(text, NUMBER_PATTERN)
    )
    return finite_or_null(validated.try_cast("double"))


def safe_div(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning null when the denominator is 0 or the result is not finite."""
    return finite_or_null(F.try_divide(numerator, denominator))


def simple_return(price: ColumnOrName, prior_price: ColumnOrName) -> Column:
    """Compute the return from ``prior_price`` to ``price``; null when ``prior_price`` is 0."""
    return safe_div(price, prior_price) - 1


def relative_change_sql(current: str, previous: str) -> str:
    """Return SQL for ``(current - previous) / previous``. The denominator keeps its sign."""
    return finite_or_null_sql(f"try_divide({current} - {previous}, {previous})")
