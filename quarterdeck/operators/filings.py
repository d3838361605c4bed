"""Pivot long-format filings into one row of fundamentals per ticker and quarter."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.times import quarter_end
from quarterdeck.operators.filtering import drop_null_rows
from quarterdeck.operators.ordering import last_per_key

# Maps each supported fact label to its measure name.
MEASURES = {
    "Assets": "assets",
    "Liabilities": "liabilities",
    "Net Income (Loss) Attributable to Parent": "net_income",
    "Entity Common Stock, Shares Outstanding": "shares_main",
    "Common Stock, Shares, Outstanding": "shares_alt",
    "Payments to Acquire Property, Plant, and Equipment": "capex_paid",
    "Capital Expenditures Incurred but Not yet Paid": "capex_unpaid",
}
FACT_KEY = ("ticker", "measure", "period_end")


def select_measure_facts(
    facts: DataFrame, measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Map labels to measure names, dropping facts without a ticker, period end or known label."""
    label_map = F.create_map(
        *[F.lit(text) for pair in measures.items() for text in pair]
    )
    measure = F.try_element_at(label_map, "fact_label").alias("measure")
    mapped = facts.select("ticker", measure, "period_end", "val", "filed", "line_no")
    return drop_null_rows(mapped, FACT_KEY)


def deduplicate_filings(measure_facts: DataFrame) -> DataFrame:
    """Keep each fact's latest filing. Null dates count as latest; the later line breaks ties."""
    return last_per_key(
        measure_facts, FACT_KEY, [F.isnull("filed"), "filed", "line_no"]
    )


def latest_filings(
    facts: DataFrame, measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Resolve restatements, dropping any fact whose latest filing has a null value."""
    return deduplicate_filings(select_measure_facts(facts, measures)).filter(
        "val IS NOT NULL"
    )


def quarterly_fundamentals(
    filings: DataFrame, measures: Iterable[str] = tuple(MEASURES.values())
) -> DataFrame:
    """Pivot to one column per measure, taking the value with the quarter's latest period end.

    Facts are dated by period end, not filing date, so restatements apply retroactively.
    """
    latest_values = [
        F.expr(f"max_by(val, IF(measure = '{name}', period_end, NULL)) AS {name}")
        for name in measures
    ]
    wide = filings.groupBy("ticker", quarter_end("period_end").alias("quarter")).agg(
        *latest_values
    )
    return with_shares_outstanding(wide)


def with_shares_outstanding(fundamentals: DataFrame) -> DataFrame:
    """Add ``shares_outstanding`` from ``shares_main``, falling back to ``shares_alt``."""
    return fundamentals.withColumn(
        "shares_outstanding", F.coalesce("shares_main", "shares_alt")
    )
