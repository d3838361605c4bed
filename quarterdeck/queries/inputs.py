"""Settings and intermediate tables shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.models.ensemble import TreeEnsemble
from quarterdeck.operators.features import ALL_FEATURES
from quarterdeck.operators.lexicon import Lexicon
from quarterdeck.operators.reasons import Wording
from quarterdeck.operators.requests import SearchPlan
from quarterdeck.operators.scoring import ScoringQuarter
from quarterdeck.plans.panel import build_news_counts, build_panel, build_targets
from quarterdeck.plans.publishing import build_explained_picks
from quarterdeck.runtime import materialize, new_scratch_path, repartition_small_scan
from quarterdeck.sources.files import exists
from quarterdeck.sources.loaders import load_labelled_headlines, load_prices
from quarterdeck.sources.published import Publication, RunSettings
from quarterdeck.sources.tables import read_table, repartition_payloads, table_path

SEARCH_PLAN = SearchPlan(since="2006-01-01", until="2022-09-20")
LABELLER = "alder"
WORDING = Wording(
    phrases={
        "PB": "priced low against book value",
        "NewsPosMinusNeg": "tone of the news",
    },
    labels={
        "PB": "Price to book",
        "PE": "Price to earnings",
        "RelativeReturn": "Return against the market",
    },
)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an optional table exists in the data directory."""
    return exists(spark, table_path(data_dir, name))


def load_facts_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw filing facts and raw daily price bars."""
    return read_table(spark, data_dir, "filing_facts"), read_table(
        spark, data_dir, "price_bars"
    )


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily price bars with typed columns."""
    return load_prices(read_table(spark, data_dir, "price_bars"))


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw search response payloads, repartitioned for parsing."""
    return repartition_payloads(read_table(spark, data_dir, "feed_payloads"))


def load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored headlines, repartitioned for title scoring."""
    return repartition_small_scan(
        read_table(spark, data_dir, "headlines"), "headline_id", rows_per_task=20_000
    )


def labelled_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the headlines of all labellers with typed columns."""
    return load_labelled_headlines(read_table(spark, data_dir, "labelled_headlines"))


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the sentiment lexicon."""
    return Lexicon(read_table(spark, data_dir, "lexicon"))


def load_news_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quarterly headline counts for the labeller used by the feature panel."""
    return build_news_counts(
        read_table(spark, data_dir, "labelled_headlines"), LABELLER
    )


def load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel's rows and target labels."""
    return build_targets(*load_facts_and_prices(spark, data_dir))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel with all 63 features. News features are null without labelled headlines."""
    news_counts = (
        load_news_counts(spark, data_dir)
        if has_table(spark, data_dir, "labelled_headlines")
        else None
    )
    return build_panel(*load_facts_and_prices(spark, data_dir), news_counts)


def load_panel_without_news(
    spark: SparkSession, data_dir: str, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Build the panel from filings and prices only."""
    return build_panel(*load_facts_and_prices(spark, data_dir), features=features)


def load_latest_quarter(spark: SparkSession, data_dir: str) -> ScoringQuarter:
    """Load the panel's latest quarter and its preceding history."""
    return ScoringQuarter.of(materialize(panel(spark, data_dir)))


def load_saved_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Load the pretrained boosted tree ensemble from the data directory."""
    return TreeEnsemble(read_table(spark, data_dir, "saved_trees"), ALL_FEATURES)


def get_saved_model_settings() -> RunSettings:
    """Return the run settings for scoring with the saved model."""
    return RunSettings("saved trees", sentiment_source=LABELLER)


def load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's scores for the latest quarter, with current and prior metrics."""
    scoring_quarter = load_latest_quarter(spark, data_dir)
    return scoring_quarter.predictions_table(
        load_saved_model(spark, data_dir).score(scoring_quarter.matrix())
    )


def load_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's picks for the latest quarter, with explanations."""
    return build_explained_picks(
        load_latest_quarter(spark, data_dir), load_saved_model(spark, data_dir)
    )


def create_publication(spark: SparkSession, data_dir: str) -> Publication:
    """Publish the saved model's picks as a document in a new scratch directory."""
    scoring_quarter = load_latest_quarter(spark, data_dir)
    publisher = Publication(spark, new_scratch_path(spark, "published"))
    picks = build_explained_picks(scoring_quarter, load_saved_model(spark, data_dir))
    publisher.write_picks(picks, scoring_quarter.quarter, get_saved_model_settings())
    return publisher


def get_or_create_publication(spark: SparkSession, data_dir: str) -> Publication:
    """Return the publication in ``<data_dir>/published`` if it has picks, or create a new one."""
    existing = Publication(spark, f"{data_dir}/published")
    return existing if existing.has_picks() else create_publication(spark, data_dir)
