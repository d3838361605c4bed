"""Point-in-time fundamentals as of each quarter end, alongside the panel's restated values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.times import quarter_end
from quarterdeck.operators.filings import (
    FACT_KEY,
    MEASURES,
    select_measure_facts,
    deduplicate_filings,
    with_shares_outstanding,
)
from quarterdeck.operators.ordering import last_per_key
from quarterdeck.operators.prices import QUARTER_KEY
from quarterdeck.runtime import materialize

_CELL_KEY = (*QUARTER_KEY, "measure")


def _build_hindsight_cells(versions: DataFrame, measures: list[str]) -> DataFrame:
    """Return the latest restated value and its filing date for each panel row and measure."""
    current = deduplicate_filings(versions).filter("val IS NOT NULL")
    with_quarter = current.withColumn("quarter", quarter_end("period_end"))
    latest_sql = "max_by(struct(val, filed), IF(measure = '{}', period_end, NULL))"
    cells = [
        F.expr(f"('{name}' AS measure, {latest_sql.format(name)} AS panel)")
        for name in measures
    ]
    panel_rows = with_quarter.groupBy(*QUARTER_KEY).agg(F.array(*cells).alias("cells"))
    return panel_rows.select(*QUARTER_KEY, F.inline("cells"))


def _build_validity_intervals(versions: DataFrame) -> DataFrame:
    """Return the fact with the latest period end per ticker, measure and validity interval."""
    known_until = F.lead("known_from").over(
        Window.partitionBy(*FACT_KEY).orderBy("known_from")
    )
    intervals = versions.filter("filed IS NOT NULL").withColumn(
        "known_until", known_until
    )
    return (
        intervals.filter("val IS NOT NULL")
        .groupBy("ticker", "measure", "known_from", "known_until")
        .agg(F.max(F.struct("period_end", "val", "filed")).alias("known"))
    )


def point_in_time_fundamentals(
    facts: DataFrame, measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Return the panel value and the point-in-time value for each panel row and measure.

    A fact is known from the first quarter end on or after both its period end and its filing date.
    Undated filings are never known. Filings are first deduplicated to one version per fact and
    quarter, so the calendar, not a ticker's filing count, bounds later window and group sizes.
    """
    known_from = F.when(
        F.isnotnull("filed"), quarter_end(F.greatest("filed", "period_end"))
    )
    filings = select_measure_facts(facts, measures).withColumn("known_from", known_from)
    versions = materialize(
        last_per_key(filings, [*FACT_KEY, "known_from"], ["filed", "line_no"])
    )
    intervals = F.collect_list(F.struct("known_from", "known_until", "known")).alias(
        "spans"
    )
    histories = (
        _build_validity_intervals(versions).groupBy("ticker", "measure").agg(intervals)
    )
    is_current = "span -> span.known_from <= quarter AND (quarter < span.known_until) IS NOT false"
    return (
        _build_hindsight_cells(versions, list(measures.values()))
        .join(histories, ["ticker", "measure"], "left")
        .selectExpr(
            *_CELL_KEY,
            "panel",
            f"array_max(filter(spans, {is_current}).known) AS known",
        )
        .selectExpr(
            *_CELL_KEY,
            *[f"panel.{name} AS panel_{name}" for name in ("val", "filed")],
            *[
                f"known.{name} AS known_{name}"
                for name in ("val", "period_end", "filed")
            ],
        )
    )


def as_of_fundamentals(facts: DataFrame) -> DataFrame:
    """Return the rows of ``quarterly_fundamentals`` with point-in-time values, however stale."""
    pivot_sql = "max(IF(measure = '{0}', known_val, NULL)) AS {0}"
    known_values = [F.expr(pivot_sql.format(name)) for name in MEASURES.values()]
    wide = point_in_time_fundamentals(facts).groupBy(*QUARTER_KEY).agg(*known_values)
    return with_shares_outstanding(wide)
