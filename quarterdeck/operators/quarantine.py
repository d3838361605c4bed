"""Data quality checks that report the raw values the loaders set to null and the rows they drop."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.headers import ColumnResolver
from quarterdeck.functions.numbers import parse_number
from quarterdeck.functions.sentiment import SENTIMENTS
from quarterdeck.functions.text import clean_text, trim
from quarterdeck.functions.times import parse_time


def _valid_sentiment_or_null(text: Column) -> Column:
    return F.when(F.lower(trim(text)).isin(*SENTIMENTS), text)


@dataclass(frozen=True)
class ColumnCheck:
    """Validation rule for a raw column. ``names`` lists its aliases; the last one is reported.

    A non-blank value gets the error label ``complaint`` if the parser ``read`` returns null. If
    ``is_required`` is true, the loader drops any row with an error in this column.
    """

    names: tuple[str, ...]
    read: Callable[[Column], Column] = clean_text
    is_required: bool = False
    complaint: str = "unreadable"

    def finding(self, resolver: ColumnResolver) -> Column:
        """Build a struct of ``column_name``, ``problem`` (null if valid) and ``raw_value``."""
        value = resolver.required(*self.names)
        error = F.when(F.isnull(clean_text(value)), "blank")
        error = error.when(F.isnull(self.read(value)), self.complaint)
        name = F.lit(self.names[-1]).alias("column_name")
        return F.struct(name, error.alias("problem"), value.alias("raw_value"))


COLUMN_CHECKS = {
    "filing_facts": (
        ColumnCheck(("ticker",)),
        ColumnCheck(("label", "fact_label")),
        ColumnCheck(("val",), parse_number),
        ColumnCheck(("end", "period_end"), parse_time),
        ColumnCheck(("filed",), parse_time),
    ),
    "price_bars": (
        ColumnCheck(("ticker",), is_required=True),
        ColumnCheck(("date", "bar_time"), parse_time, is_required=True),
        ColumnCheck(("close", "close_price"), parse_number, is_required=True),
        ColumnCheck(("volume",), parse_number),
    ),
    "labelled_headlines": (
        ColumnCheck(("ticker",), is_required=True),
        ColumnCheck(("date", "published"), parse_time, is_required=True),
        ColumnCheck(("sentiment",), _valid_sentiment_or_null, complaint="unknown"),
    ),
}


def find_invalid_lines(raw_df: DataFrame, checks: Sequence[ColumnCheck]) -> DataFrame:
    """Return each invalid raw ``line`` with its ``line_no``, ``problems`` and ``row_dropped``."""
    resolver = ColumnResolver(raw_df, "quarantined")
    check_results = F.array(*[check.finding(resolver) for check in checks])
    line_no = resolver.required("line_no", dtype="bigint").alias("line_no")
    checked_df = raw_df.select(
        line_no, F.struct("*").alias("line"), check_results.alias("findings")
    )
    # Drop valid rows with a generator: a filter would be pushed down and repeat the parsing.
    wrapped_errors = F.array(
        F.filter("findings", lambda result: result["problem"].isNotNull())
    )
    non_empty_errors = F.explode(
        F.filter(wrapped_errors, lambda errors: F.size(errors) > 0)
    ).alias("problems")
    required_names = F.lit([check.names[-1] for check in checks if check.is_required])
    is_dropped = F.arrays_overlap(
        "problems.column_name", required_names.cast("array<string>")
    )
    return checked_df.select("line_no", "line", non_empty_errors).withColumn(
        "row_dropped", is_dropped
    )


def explode_validation_errors(invalid_df: DataFrame) -> DataFrame:
    """Explode the output of ``find_invalid_lines`` into one row per validation error."""
    return invalid_df.select("line_no", F.inline("problems"), "row_dropped")
