"""Timestamp, date and quarter helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterdeck.functions.columns import ColumnOrName
from quarterdeck.functions.text import extract_full_match

SECONDS_PER_DAY = 86_400
_UTC_NAMES = ["UTC", "Etc/UTC"]

ISO_TIME_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z|[+-]\d\d:\d\d)?+)?+"
FEED_TIME_PATTERN = (
    r"\A(?:[A-Za-z]++, *+)?+(\d\d?+ [A-Za-z]{3} (?!0000)\d{4} \d\d:\d\d:\d\d(?: [+-]\d{4})?+)"
    r"(?:(?<=:\d\d) GMT)?+\z"
)


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional time, fractional seconds and zone (UTC by default).

    Returns null for other formats and invalid dates.
    """
    ts_text = extract_full_match(text, ISO_TIME_PATTERN)
    has_zone = ts_text.endswith("Z") | F.substring(ts_text, -6, 1).isin("+", "-")
    suffix = (
        F.when(F.octet_length(ts_text) == 10, "T00:00:00Z")
        .when(has_zone, "")
        .otherwise("Z")
    )
    # A UTC session needs no suffix, so the optimizer prunes that branch.
    zoned_text = F.when(F.current_timezone().isin(_UTC_NAMES), ts_text).otherwise(
        F.concat(ts_text, suffix)
    )
    return zoned_text.try_cast("timestamp_ltz")


def parse_feed_time(text: ColumnOrName) -> Column:
    """Read a trimmed RSS date such as ``Tue, 4 Apr 2017 08:00:00 GMT``, else as ``parse_time``."""
    ts_text = F.regexp_extract(text, FEED_TIME_PATTERN, 1)
    zoned_text = F.substring_index(F.concat(ts_text, F.lit(" +0000")), " ", 5)
    rfc822_ts = F.try_to_timestamp(zoned_text, F.lit("d MMM yyyy HH:mm:ss Z"))
    return F.when(F.substring(text, 5, 1) == "-", parse_time(text)).otherwise(rfc822_ts)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def quarter_end(timestamp: ColumnOrName) -> Column:
    """Return the last day of a timestamp's UTC calendar quarter, used as the quarter key."""
    return F.date_sub(F.add_months(F.trunc(utc_date(timestamp), "quarter"), 3), 1)


def iso_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 ending in ``+00:00``, with fractional seconds if nonzero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_text = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )
    return F.concat(F.replace(utc_text, F.lit(" "), F.lit("T")), F.lit("+00:00"))


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a key whose ascending order sorts timestamps newest first."""
    return -F.unix_micros(timestamp)
