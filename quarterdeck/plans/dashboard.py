"""Write the dashboard tables and chat answers for previously published results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.operators import chat, dashboard
from quarterdeck.operators.reasons import DEFAULT_WORDING, Wording
from quarterdeck.runtime import materialize, run_concurrently
from quarterdeck.sources.csv_files import write_reports
from quarterdeck.sources.files import require_empty_folder
from quarterdeck.sources.published import Publication


@dataclass(frozen=True)
class Dashboard:
    """Dashboard outputs: the pick ``cards``, and the chat ``answers`` if messages were provided."""

    cards: DataFrame
    answers: DataFrame | None


def _filter_to_picks(df: DataFrame | None, picks: DataFrame) -> DataFrame | None:
    """Materialize the picked stocks' rows, matching any ticker spelling and preserving it."""
    if df is None:
        return None
    filtered = dashboard.filter_to_watchlist(
        df.withColumn("_spelling", F.col("ticker")), picks
    )
    return materialize(
        filtered.withColumn("ticker", F.col("_spelling")).drop("_spelling")
    )


def write_dashboard(
    publisher: Publication,
    folder: str,
    wording: Wording = DEFAULT_WORDING,
    symbols: DataFrame | None = None,
    prices: DataFrame | None = None,
    headlines: DataFrame | None = None,
    messages: DataFrame | None = None,
) -> Dashboard:
    """Write the pick cards and any optional tables whose inputs are available.

    Picks and reasons come only from the published results, which are not modified. Answers are
    written as JSON Lines because they contain arrays; all other tables are written as CSV.
    """
    require_empty_folder(publisher.spark, folder)
    picks = materialize(publisher.read_picks())
    # Each scan of prices or headlines parses every row, so filter and aggregate them once up front.
    bars, stories, summary = run_concurrently(
        publisher.spark,
        lambda: _filter_to_picks(prices, picks),
        lambda: _filter_to_picks(headlines, picks),
        lambda: (
            None
            if headlines is None
            else materialize(dashboard.summarise_news(headlines))
        ),
    )
    cards = materialize(
        dashboard.build_pick_cards(picks, wording, symbols, bars, stories)
    )
    tables = {"cards": cards}
    if publisher.has_predictions():
        tables["metric_changes"] = dashboard.metric_changes(
            publisher.read_predictions()
        )
    if prices is not None:
        tables["price_history"] = dashboard.price_history(
            dashboard.filter_to_watchlist(bars, picks)
        )
    if headlines is not None:
        tables["headline_feed"] = dashboard.headline_feed(
            dashboard.filter_to_watchlist(stories, picks)
        )
        tables["headline_digest"] = dashboard.headline_digest(
            headlines, summary=summary
        )
    write_reports(tables, folder)
    if messages is None:
        return Dashboard(cards, None)
    answers = materialize(
        chat.build_detailed_answers(messages, picks, headlines, wording, summary)
    )
    answers.write.json(f"{folder}/answers")
    return Dashboard(cards, answers)
