"""Answers to "do you recommend ...?" chat messages, based on published picks and news."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.columns import ColumnOrName
from quarterdeck.functions.text import canonical_ticker, trim
from quarterdeck.functions.times import utc_date
from quarterdeck.operators.dashboard import filter_to_watchlist, summarise_news
from quarterdeck.operators.ordering import first_per_key
from quarterdeck.operators.reasons import Wording
from quarterdeck.operators.skew import lookup_join
from quarterdeck.runtime import materialize, small_table

# Common words in questions that would otherwise be parsed as ticker symbols.
STOP_WORDS = tuple(
    "DO YOU RECOMMEND STOCK THE A AN BUY SELL LONG SHORT OF FOR IS THIS".split()
)

# A symbol is a letter followed by up to six letters, digits, dots or hyphens.
_QUOTED_SYMBOL_PATTERN = r"""['"(\[]([A-Za-z][A-Za-z0-9.-]{0,6})['")\]]"""
_BARE_SYMBOL_PATTERN = r"(?<![A-Za-z0-9.-])([A-Za-z](?:[A-Za-z0-9.-]{0,5}[A-Za-z0-9])?)[.-]*+(?![A-Za-z0-9])"

_HEADLINES_SCHEMA = "line_no bigint, ticker string, ts timestamp, title string, url string, sentiment string"
_SENTIMENT_COUNT_COLUMNS = ("n_positive", "n_negative", "n_neutral")

# Answer prefix template for each verdict; %s is replaced with the ticker.
_ANSWER_PREFIXES = {
    "help": "Ask whether I recommend a stock, and name its symbol.",
    "no_ticker": "Which stock do you mean? Please name its symbol.",
    "long": "%s is on the long list: the model expects it to beat the market.",
    "short": "%s is on the short list: the model expects it to trail the market.",
    "neutral": "%s is on neither list, so the model takes no side.",
}


def extract_ticker(text: ColumnOrName) -> Column:
    """Extract the first quoted or bracketed symbol, falling back to the last symbol-like token."""
    quoted_symbol = F.nullif(
        F.regexp_extract(text, _QUOTED_SYMBOL_PATTERN, 1), F.lit("")
    )
    tokens = F.regexp_extract_all(text, F.lit(_BARE_SYMBOL_PATTERN), 1)
    candidates = F.filter(tokens, lambda token: ~F.upper(token).isin(*STOP_WORDS))
    return canonical_ticker(
        F.coalesce(quoted_symbol, F.try_element_at(candidates, F.lit(-1)))
    )


def parse_questions(messages: DataFrame) -> DataFrame:
    """Parse non-blank messages into distinct rows with an ``asks`` advice flag and a ``ticker``."""
    is_request = F.col("body").rlike("(?i)recommend")
    ticker = F.when(is_request, extract_ticker("body"))
    non_blank_df = messages.filter(trim("body") != "")
    return non_blank_df.select(
        "message_id", is_request.alias("asks"), ticker.alias("ticker")
    ).distinct()


def ticker_mentions(messages: DataFrame) -> DataFrame:
    """Return the ticker mentioned in each recommendation request, or null if there is none."""
    return parse_questions(messages).filter("asks").drop("asks")


def _format_answer() -> Column:
    """Format the verdict, reasons and news as sentences, omitting any missing parts."""
    ticker = F.coalesce("published_ticker", "ticker")
    verdict = F.col("verdict")
    prefixes = [
        F.when(verdict == key, F.format_string(_ANSWER_PREFIXES[key], ticker))
        for key in _ANSWER_PREFIXES
    ]
    reasons = F.format_string("What weighs most: %s.", F.array_join("reasons", "; "))
    counts = F.format_string(
        "Its headlines: %d positive, %d negative and %d neutral.",
        *_SENTIMENT_COUNT_COLUMNS,
    )
    titles = F.format_string(
        'The newest: "%s".', F.array_join("newest.title", '" and "')
    )
    news = F.when(F.isnotnull("newest"), F.concat_ws(" ", counts, titles))
    return F.concat_ws(" ", *prefixes, F.when(F.size("reasons") > 0, reasons), news)


def build_detailed_answers(
    messages: DataFrame,
    picks: DataFrame,
    headlines: DataFrame | None,
    wording: Wording,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Return the verdict, pick reasons, news and formatted ``answer`` for each non-blank message.

    A ticker on both lists is treated as long. Messages that do not request a recommendation get
    the 'help' verdict. Without ``headlines`` the news columns are null. Pass a precomputed
    ``summarise_news`` result as ``summary`` to avoid scanning the headlines.
    """
    if headlines is None:
        headlines = small_table(messages.sparkSession, [], _HEADLINES_SCHEMA)
    questions = materialize(parse_questions(messages))
    pick_details = picks.select(
        canonical_ticker("ticker").alias("ticker"),
        F.col("ticker").alias("published_ticker"),
        "side",
        "pick_rank",
        wording.of_contributions().alias("reasons"),
    )
    deduped_picks = first_per_key(
        pick_details, ["ticker"], [F.col("side") != "long", "pick_rank"]
    )
    if summary is None:
        summary = summarise_news(filter_to_watchlist(headlines, questions))
    lookup_df = deduped_picks.join(summary, "ticker", "full")
    verdict_sql = """CASE WHEN NOT asks THEN 'help' WHEN ticker IS NULL THEN 'no_ticker'
        ELSE coalesce(side, 'neutral') END"""

    def to_dated_headline(headline: Column) -> Column:
        return headline.withField("day", utc_date(headline["ts"])).dropFields(
            "place", "ts"
        )

    answers = lookup_join(
        questions, lookup_df, ["ticker"], "left", row_id="message_id"
    ).select(
        "message_id",
        "ticker",
        F.expr(f"{verdict_sql} AS verdict"),
        "published_ticker",
        "pick_rank",
        "reasons",
        *_SENTIMENT_COUNT_COLUMNS,
        F.transform("newest", to_dated_headline).alias("newest"),
    )
    return answers.withColumn("answer", _format_answer())


def answer_questions(
    messages: DataFrame, picks: DataFrame, headlines: DataFrame | None, wording: Wording
) -> DataFrame:
    """Reduce ``build_detailed_answers`` to verdict, main reason, news counts and latest title."""
    return build_detailed_answers(messages, picks, headlines, wording).selectExpr(
        "message_id",
        "ticker",
        "verdict",
        "get(reasons, 0) AS main_reason",
        *_SENTIMENT_COUNT_COLUMNS,
        "get(newest, 0).title AS newest_title",
    )
