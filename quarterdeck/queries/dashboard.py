"""Queries for the dashboard's views and chat responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.functions.times import iso_utc
from quarterdeck.operators import chat, dashboard
from quarterdeck.plans.dashboard import write_dashboard
from quarterdeck.plans.panel import parse_labeller_headlines
from quarterdeck.queries import inputs
from quarterdeck.queries.publishing import select_picks
from quarterdeck.runtime import materialize, new_scratch_path
from quarterdeck.sources.csv_files import write_csv
from quarterdeck.sources.loaders import parse_symbol_list
from quarterdeck.sources.tables import read_table


def _load_display_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_labeller_headlines(
        read_table(spark, data_dir, "labelled_headlines"), inputs.LABELLER
    )


def _load_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_symbol_list(read_table(spark, data_dir, "listings"))


def _load_optional_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame | None]:
    """Load company names, prices and headlines, with ``None`` for each missing table."""
    loaders = {
        "listings": _load_symbols,
        "price_bars": inputs.prices,
        "labelled_headlines": _load_display_headlines,
    }
    return [
        (
            loader(spark, data_dir)
            if inputs.has_table(spark, data_dir, table_name)
            else None
        )
        for table_name, loader in loaders.items()
    ]


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's closing prices and volumes for its last five trading years."""
    return dashboard.price_history(inputs.prices(spark, data_dir))


def headline_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeller's headlines in the display order of the stock page."""
    return dashboard.headline_feed(
        inputs.labelled_headlines(spark, data_dir), ["labeller"]
    )


def headline_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time sentiment counts and the two latest headlines per labeller and stock."""
    return dashboard.headline_digest(
        inputs.labelled_headlines(spark, data_dir), ["labeller"]
    )


def pick_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headlines of the picked stocks to CSV and return them."""
    headlines = _load_display_headlines(spark, data_dir)
    picks = select_picks(spark, data_dir)
    watchlist_headlines = materialize(
        dashboard.filter_to_watchlist(headlines, picks).drop("labeller")
    )
    export_df = watchlist_headlines.withColumn("ts", iso_utc("ts")).withColumnRenamed(
        "ts", "date"
    )
    write_csv(export_df, new_scratch_path(spark, "pick-headlines"))
    return watchlist_headlines


def dashboard_pick_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a card per published pick, enriched with names, prices and headlines if available."""
    picks = inputs.get_or_create_publication(spark, data_dir).read_picks()
    return dashboard.build_pick_cards(
        picks, inputs.WORDING, *_load_optional_inputs(spark, data_dir)
    )


def ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ticker from each chat message that asks for a recommendation."""
    return chat.ticker_mentions(read_table(spark, data_dir, "chat_messages"))


def answer_chat_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each message with a long, short or neutral recommendation, its reason and news."""
    messages = read_table(spark, data_dir, "chat_messages")
    picks = inputs.load_picks(spark, data_dir)
    return chat.answer_questions(
        messages, picks, _load_display_headlines(spark, data_dir), inputs.WORDING
    )


def publication_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a publication's formatted cards, news digest and chat answers; return the answers."""
    return write_dashboard(
        inputs.get_or_create_publication(spark, data_dir),
        new_scratch_path(spark, "dashboard"),
        inputs.WORDING,
        *_load_optional_inputs(spark, data_dir),
        read_table(spark, data_dir, "chat_messages"),
    ).answers
