"""Row numbering and company name lookup for symbol lists that may contain duplicate tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.operators.ordering import with_row_number
from quarterdeck.operators.skew import lookup_join


def get_company_names(symbols: DataFrame) -> DataFrame:
    """Return the company name from each ticker's last listing."""
    return symbols.groupBy("ticker").agg(
        F.max_by("company", "list_pos").alias("company")
    )


def numbered_symbols(symbols: DataFrame) -> DataFrame:
    """Number the listings from 1 and join each to its ticker's current company name."""
    numbered = with_row_number(symbols.drop("company"), [], ["list_pos"], "symbol_no")
    joined = lookup_join(
        numbered, get_company_names(symbols), ["ticker"], "inner", row_id="list_pos"
    )
    return joined.select("list_pos", "symbol_no", "ticker", "company")
