"""Streaming upserts of filings and restatements into a table of current facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterdeck.functions.times import quarter_end
from quarterdeck.operators.filings import select_measure_facts, deduplicate_filings
from quarterdeck.sources.loaders import load_facts
from quarterdeck.sources.quarterly_table import QuarterlyTable
from quarterdeck.streaming.landing import start_foreach_batch

_FACTS_SCHEMA = (
    "ticker string, measure string, period_end timestamp, val double, filed timestamp, "
    "line_no bigint, erased boolean, quarter date"
)


def current_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the facts table maintained by ``upsert_stream``."""
    return QuarterlyTable(spark, folder, _FACTS_SCHEMA).read().drop("quarter")


def upsert_stream(
    raw_facts: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the highest-precedence filing for each fact, regardless of arrival order.

    If that filing has a null value, it is kept as a tombstone (``erased``) so that an older filing
    cannot restore the fact.
    """
    table = QuarterlyTable(raw_facts.sparkSession, folder, _FACTS_SCHEMA)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        updates = deduplicate_filings(
            select_measure_facts(load_facts(batch))
        ).withColumns({"erased": F.isnull("val"), "quarter": quarter_end("period_end")})
        table.update(
            updates,
            lambda existing, incoming: deduplicate_filings(
                existing.unionByName(incoming)
            ),
        )

    return start_foreach_batch(raw_facts, upsert_batch, folder, every)
