"""Tests for the dashboard tables and chat answers. All messages and headlines are synthetic."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quarterdeck.operators import chat, dashboard
from quarterdeck.operators.reasons import Wording, top_reasons
from quarterdeck.plans.dashboard import write_dashboard
from quarterdeck.sources.csv_files import read_csv
from tests.comparing import assert_rows_equal

EARLY = datetime(2022, 1, 1, tzinfo=UTC)
LATE = datetime(2022, 1, 2, tzinfo=UTC)
WORDING = Wording(
    phrases={"PB": "cheap"}, labels={"PB": "Price to book", "PE": "Price to earnings"}
)
MESSAGES_SCHEMA = "message_id long, body string"


@pytest.fixture(scope="module")
def picks(table):
    contributions = [("PB", 50.0), ("PE", 30.0), ("CapEx", 15.0), ("Turnover", 5.0)]
    rows = [
        ("long", 1, "AB-C", 0.9, contributions),
        ("short", 2, "AB-C", 0.9, contributions),
    ]
    return table(
        [*rows, ("short", 1, "ZZ", 0.1, [])],
        "side string, pick_rank int, ticker string, prob double, "
        "contrib array<struct<metric: string, percent: double>>",
    )


@pytest.fixture(scope="module")
def headlines(table):
    rows = [
        (1, "AB/C", EARLY, "old", None, "negative"),
        (2, "AB. C", LATE, None, None, "mixed"),
        (3, "AB.C", LATE, None, "address", None),
        (4, "AB-C", LATE, "up", None, "positive"),
        (5, "AB-C", LATE, "down", None, "negative"),
        (6, "QQ", LATE, "only", None, "neutral"),
    ]
    columns = "ticker string, ts timestamp, title string, url string, sentiment string"
    return table(rows, f"line_no long, {columns}")


@pytest.fixture(scope="module")
def prices(table):
    rows = [
        (1, "AB-C", LATE, 2.0, None),
        (2, "AB-C", LATE, 3.0, 7.0),
        (3, "AB-C", EARLY, 1.0, 1.0),
    ]
    return table(
        rows, "line_no long, ticker string, ts timestamp, close double, volume double"
    )


def test_price_history_keeps_latest_bars(prices):
    history = dashboard.price_history(prices, 2).select("bar_no", "close", "volume")
    assert_rows_equal(history, [(1, 2.0, 0.0), (2, 3.0, 7.0)])


def test_headline_feed_sorts_negative_first_on_timestamp_ties(headlines):
    feed = dashboard.headline_feed(headlines).filter("ticker = 'AB.C'")
    titles = ["down", "up", "address", "(untitled)", "old"]
    assert_rows_equal(feed.select("feed_pos", "shown_title"), enumerate(titles, 1))


def test_headline_digest_counts_exclude_unknown_sentiments(headlines):
    digest = dashboard.headline_digest(headlines).drop("newest_ts", "second_ts")
    assert_rows_equal(
        digest,
        [("AB.C", 1, 2, 1, "(untitled)", "address"), ("QQ", 0, 0, 1, "only", None)],
    )


def test_metric_changes_derives_missing_prior_value_from_pct_change(table):
    rows = [
        ("A", "110", "0.1"),
        ("B", "110", "-1"),
        ("C", " ", "0.1"),
        ("D", "1.0E-5", None),
    ]
    changes = dashboard.metric_changes(
        table(rows, "Ticker string, PB string, PB_pctchg_qoq string")
    )
    expected = [
        ("A", 110.0, 100.0, 0.1),
        ("B", 110.0, None, -1.0),
        ("C", None, None, 0.1),
    ]
    assert_rows_equal(
        changes.filter("metric = 'PB'").drop("metric"),
        [*expected, ("D", 1e-5, None, None)],
    )


def test_wording_falls_back_from_phrase_to_label_to_name(picks):
    wordings = top_reasons(picks, WORDING).select("reason_rank", "wording")
    assert_rows_equal(wordings, [(1, "cheap"), (2, "Price to earnings"), (3, "CapEx")])


def test_pick_cards_with_and_without_optional_inputs(table, picks, prices, headlines):
    symbol_rows = [(1, "ZZ", "Old"), (2, "ZZ", "New"), (3, "AB.C", "Other spelling")]
    symbols = table(symbol_rows, "list_pos long, ticker string, company string")
    reasons = ("cheap", "Price to earnings, CapEx")
    full_cards = dashboard.build_pick_cards(
        picks, WORDING, symbols, prices, headlines
    ).filter("pick_rank = 1")
    assert_rows_equal(
        full_cards,
        [
            ("long", 1, "AB-C", 0.9, "", *reasons, 3.0, 3, 1, 2, 1),
            ("short", 1, "ZZ", 0.1, "New", None, None, None, 0, None, None, None),
        ],
    )
    minimal_cards = dashboard.build_pick_cards(picks, WORDING).filter("side = 'long'")
    assert minimal_cards.dtypes == full_cards.dtypes
    assert_rows_equal(
        minimal_cards,
        [("long", 1, "AB-C", 0.9, "", *reasons, None, 0, None, None, None)],
    )


def test_extracts_ticker_from_question(table):
    cases = {
        "Do you recommend ko stock?": "KO",
        "RECOMMENDED: 'toolongxx' [ab-c\" or (zz) then qq": "AB.C",
        "Do you recommend this stock?": None,
        "recommend abcdefg.-. or 1ab and abcdefgh": "AND",
        "recommend ab.c--": "AB.C",
        "recommend .ab": None,
        "recommend éab_": "AB",
    }
    messages = table(
        [*enumerate(cases)] * 2 + [(99, "what about KO?")], MESSAGES_SCHEMA
    )
    assert_rows_equal(chat.ticker_mentions(messages), enumerate(cases.values()))


def test_answer_questions_assigns_verdicts(table, picks, headlines, as_if_large):
    bodies = [
        "recommend ab.c",
        "recommend zz",
        "recommend qq",
        "recommend?",
        "hello",
        "\xa0",
        None,
    ]
    answers = chat.answer_questions(
        table([*enumerate(bodies)] * 2, MESSAGES_SCHEMA), picks, headlines, WORDING
    )
    no_news = (None,) * 4
    expected = [
        (0, "AB.C", "long", "cheap", 1, 2, 1, "(untitled)"),
        (1, "ZZ", "short", None, *no_news),
        (2, "QQ", "neutral", None, 0, 0, 1, "only"),
        (3, None, "no_ticker", None, *no_news),
        (4, None, "help", None, *no_news),
    ]
    assert_rows_equal(answers, expected)


def test_write_dashboard_does_not_rescan_inputs_for_each_table(
    spark, table, picks, tmp_path
):
    def with_row_counter(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.coalesce(1).mapInArrow(count_rows, df.schema), rows_read

    rows = [(1, "AB-C", EARLY), (2, "AB.C", LATE), (3, "UNPICKED", LATE)]
    base_df = table(rows, "line_no long, ticker string, ts timestamp")
    prices, bars_read = with_row_counter(
        base_df.selectExpr("*", "double(line_no) AS close", "1D AS volume")
    )
    text_columns = dict.fromkeys(("title", "url", "sentiment"), F.lit("positive"))
    headlines, headlines_read = with_row_counter(base_df.withColumns(text_columns))
    messages = table([(1, "Do you recommend AB-C?")], MESSAGES_SCHEMA)
    source = SimpleNamespace(
        spark=spark, read_picks=lambda: picks, has_predictions=lambda: False
    )

    outputs = write_dashboard(
        source, str(tmp_path), WORDING, None, prices, headlines, messages
    )
    assert (bars_read.value, headlines_read.value) == (len(rows), 3 * len(rows))
    cards = outputs.cards.filter("ticker = 'AB-C'").select(
        "last_close", "n_bars", "n_positive"
    )
    assert_rows_equal(cards.distinct(), [(1.0, 1, 2)])
    assert_rows_equal(outputs.answers.select("verdict", "n_positive"), [("long", 2)])
    history = read_csv(spark, f"{tmp_path}/price_history").select("ticker", "close")
    assert_rows_equal(history, [("AB.C", "1.0"), ("AB.C", "2.0")])
    assert read_csv(spark, f"{tmp_path}/headline_digest").count() == 2
