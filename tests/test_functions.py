"""Tests for the text, number, timestamp and URL column functions."""

from datetime import date, datetime
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from quarterdeck.functions.numbers import parse_number, safe_div
from quarterdeck.functions.text import canonical_ticker, clean_text, words
from quarterdeck.functions.times import (
    iso_utc,
    parse_feed_time,
    parse_time,
    quarter_end,
)
from quarterdeck.functions.urls import encode_query, unwrap_redirect
from tests import by_hand
from tests.comparing import assert_rows_equal


@pytest.fixture
def check(table):
    def assert_cases(column_fn, cases: dict) -> None:
        df = table([(text,) for text in cases], "text string")
        assert_rows_equal(df.select("text", column_fn("text")), cases.items())

    return assert_cases


def test_clean_text_trims_unicode_whitespace_and_bom(check):
    cases = {
        "\ufeff a b\xa0\t": "a b",
        "\r\na\x0b": "a",
        "\u3000é\u2028": "é",
        "\u200bx": "\u200bx",
    }
    check(clean_text, {**cases, " \xa0": None, "": None, None: None})


def test_words_splits_on_any_whitespace(check):
    check(words, {" a\xa0b\n\nc ": ["a", "b", "c"], "": [], None: None})


def test_canonical_ticker_normalizes_share_class_separators(check):
    check(
        canonical_ticker,
        {" abc-b ": "ABC.B", "ABC/B": "ABC.B", "ABC.\xa0B": "ABC.B", None: None},
    )


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {
        "-1.5": -1.5,
        ".5": 0.5,
        "12e3": 12000.0,
        "+7": 7.0,
        "\t3.25\xa0": 3.25,
        "0": 0.0,
    }
    invalid = (
        "nan inf -Infinity N/A 1,204.50 1e999 1d 2f 0x1p3 1e . -- 1_0 ١٢ 1.2.3".split()
    )
    check(
        parse_number, {**valid, **dict.fromkeys([*invalid, "1 2", "\x011", "", None])}
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_timestamps_parse_as_utc_in_any_session_time_zone(check, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    valid = {
        "2020-03-08": datetime(2020, 3, 8),
        " 2020-03-08 02:30:00\xa0": datetime(2020, 3, 8, 2, 30),
        "2020-03-31T23:00:00-05:00": datetime(2020, 4, 1, 4),
        "2020-01-01T00:00:00.1234567Z": datetime(2020, 1, 1, 0, 0, 0, 123456),
        "1969-12-31 23:59:59+00:30": datetime(1969, 12, 31, 23, 29, 59),
    }
    invalid = [
        "2021-02-29",
        "0000-01-01",
        "2020-1-5",
        "2020",
        "2020-01-01T10:00",
        "now",
        "",
    ]
    invalid += ["2020-01-01 24:00:00", "2020-01-01Z", "2020-01-01 10:00:00 EST", None]
    check(parse_time, {**valid, **dict.fromkeys(invalid)})
    check(
        lambda text: quarter_end(parse_time(text)),
        {
            "2020-03-31 23:00:00-05:00": date(2020, 6, 30),
            "1969-12-31 23:59:59.5": date(1969, 12, 31),
        },
    )
    check(
        lambda text: iso_utc(parse_time(text)),
        {
            "2020-11-01 01:30:00-08:00": "2020-11-01T09:30:00+00:00",
            "2020-01-01 00:00:00.25": "2020-01-01T00:00:00.25+00:00",
        },
    )


def test_parse_feed_time(check):
    valid = {
        "Tue, 04 Apr 2017 08:00:00 GMT": datetime(2017, 4, 4, 8),
        "Fri, 4 Apr 2017 08:00:00": datetime(2017, 4, 4, 8),
        "31 Dec 2019 23:30:00 -0130": datetime(2020, 1, 1, 1),
        "2017-04-04T08:00:00Z": datetime(2017, 4, 4, 8),
    }
    invalid = [
        "31 Apr 2017 08:00:00",
        "4 Foo 2017 08:00:00",
        "4 Apr 2017 08:00:00 EST",
        "soon",
    ]
    invalid += [
        "4 Apr 2017 08:00:00 +0100 GMT",
        "4 Apr 2017 24:00:00",
        "4 Apr 17 08:00:00",
        None,
    ]
    check(parse_feed_time, {**valid, **dict.fromkeys(invalid)})


def test_safe_div_returns_null_instead_of_infinity(table):
    df = table(
        [(1.0, 0.0), (1e308, 1e-308), (None, 1.0), (1.0, -4.0)], "a double, b double"
    )
    assert_rows_equal(
        df.select(safe_div("a", "b")), [(None,), (None,), (None,), (-0.25,)]
    )


def test_encode_query_matches_quote_plus(check):
    check(
        encode_query,
        {text: quote_plus(text) for text in ["A.B-C_~*", "a b+c:d/é&%7E", "市"]},
    )


def test_unwrap_redirect_decodes_target_url_twice(check):
    queries = [
        "url=a%2Bb%2520c",
        "url=a+b",
        "url=&x=1&url=b&url=c#url=d",
        "xurl=a",
        "url=%20%C2%A0",
    ]
    queries += [
        "url=5%&y",
        "url=%zz%4",
        "url=%C3%A9%FF%25C3",
        "x=a?url=b",
        "url",
        "url=%E2%82",
    ]
    urls = [f"https://eu.news.feedhub.example/go?{query}" for query in queries]
    urls += [
        "https://news.feedhub.example:8/#f?url=a",
        "https://news.feedhub.example?url=a",
    ]
    urls += [
        "https://a.example/news.feedhub.example?url=a",
        "https://[news.feedhub.example/?url=a",
    ]
    urls += ["news.feedhub.example/go?url=a", "https://newsXfeedhub.example/?url=a"]
    assert by_hand.unwrap_redirect_url(urls[0]) == "a+b c"
    check(
        lambda text: unwrap_redirect(F.col(text), "news.feedhub.example"),
        {url: by_hand.unwrap_redirect_url(url) for url in urls},
    )
