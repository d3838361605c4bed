"""Parse raw filings, prices, labelled headlines and the symbol list into typed DataFrames.

Columns are resolved by name, case-insensitively, and extra columns are ignored. Unparseable values
become null instead of failing the job. All inputs except the symbol list may be streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.headers import ColumnResolver, header_key
from quarterdeck.functions.numbers import parse_number
from quarterdeck.functions.text import clean_text, clean_ticker, trim
from quarterdeck.functions.times import parse_time
from quarterdeck.operators.filtering import drop_null_rows
from quarterdeck.operators.symbols import numbered_symbols


def load_facts(raw_df: DataFrame) -> DataFrame:
    """Parse long-format filings into typed columns without dropping any rows."""
    resolver = ColumnResolver(raw_df, "filings")
    return raw_df.select(
        resolver.required("line_no", dtype="bigint").alias("line_no"),
        clean_ticker(resolver.required("ticker")).alias("ticker"),
        clean_text(resolver.required("label", "fact_label")).alias("fact_label"),
        parse_number(resolver.required("val")).alias("val"),
        parse_time(resolver.optional("start", "period_start")).alias("period_start"),
        parse_time(resolver.required("end", "period_end")).alias("period_end"),
        parse_time(resolver.required("filed")).alias("filed"),
    )


def load_prices(raw_df: DataFrame) -> DataFrame:
    """Parse daily bars, dropping rows with a null ticker, timestamp or close."""
    resolver = ColumnResolver(raw_df, "prices")
    parsed_df = raw_df.select(
        resolver.required("line_no", dtype="bigint").alias("line_no"),
        clean_ticker(resolver.required("ticker")).alias("ticker"),
        parse_time(resolver.required("date", "bar_time")).alias("ts"),
        parse_number(resolver.required("close", "close_price")).alias("close"),
        parse_number(resolver.required("volume")).alias("volume"),
    )
    return drop_null_rows(parsed_df, ["ticker", "ts", "close"])


def load_headlines(raw_df: DataFrame) -> DataFrame:
    """Select unlabelled headlines under their standard column names, leaving values unchanged."""
    resolver = ColumnResolver(raw_df, "headlines")
    return raw_df.select(
        resolver.required("headline_id", dtype="bigint").alias("headline_id"),
        resolver.optional("ticker").alias("ticker"),
        resolver.optional("date", "published").alias("published"),
        resolver.required("title").alias("title"),
        resolver.optional("url").alias("url"),
    )


def load_labelled_headlines(
    raw_df: DataFrame, labeller: str | None = None
) -> DataFrame:
    """Parse labelled headlines, dropping rows without a ticker or a valid date.

    Titles and URLs are optional. ``labeller`` is the default label source, used when the input
    has no ``labeller`` column.
    """
    resolver = ColumnResolver(raw_df, "sentiment")
    labeller_col = (
        resolver.optional("labeller") if resolver.find("labeller") else F.lit(labeller)
    )
    parsed_df = raw_df.select(
        resolver.optional("line_no", "headline_id", dtype="bigint").alias("line_no"),
        labeller_col.cast("string").alias("labeller"),
        clean_ticker(resolver.required("ticker")).alias("ticker"),
        parse_time(resolver.required("date", "published")).alias("ts"),
        clean_text(resolver.optional("title")).alias("title"),
        clean_text(resolver.optional("url")).alias("url"),
        F.lower(clean_text(resolver.required("sentiment"))).alias("sentiment"),
    )
    return drop_null_rows(parsed_df, ["ticker", "ts"])


def parse_symbol_list(raw_df: DataFrame) -> DataFrame:
    """Parse a symbol list, dropping blank and comment rows.

    Tickers come from the ``symbol`` column, falling back to the first column. Company names come
    from the first column whose name starts with ``security``.
    """
    resolver = ColumnResolver(raw_df, "symbols")
    columns = [key for key in map(header_key, raw_df.columns) if key != "list_pos"]
    security_cols = [name for name in columns if name.startswith("security")]
    return raw_df.select(
        resolver.required("list_pos", dtype="bigint").alias("list_pos"),
        clean_ticker(
            resolver.required("symbol" if "symbol" in columns else columns[0])
        ).alias("ticker"),
        F.coalesce(trim(resolver.optional(*security_cols[:1])), F.lit("")).alias(
            "company"
        ),
    ).filter(~F.col("ticker").startswith("#"))


def load_required_symbols(raw_df: DataFrame) -> DataFrame:
    """Apply ``parse_symbol_list`` and raise ``ValueError`` if the result is empty."""
    symbols = parse_symbol_list(raw_df)
    if symbols.isEmpty():
        raise ValueError("the symbol list holds no symbol")
    return symbols


def load_symbols(raw_df: DataFrame) -> DataFrame:
    """Load the symbols, numbered in list order, with each ticker's current company name."""
    return numbered_symbols(load_required_symbols(raw_df))
