"""Audit jobs that check input coverage and feature quality before modelling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from quarterdeck.operators.coverage import count_by_status, compute_universe_coverage
from quarterdeck.operators.features import ALL_FEATURES
from quarterdeck.operators.prices import QUARTER_KEY, quarterly_returns
from quarterdeck.operators.redundancy import (
    REDUNDANCY_THRESHOLD,
    select_non_redundant_features,
    compute_pairwise_correlations,
)
from quarterdeck.operators.screening import (
    compute_rank_correlations,
    summarise_correlations,
)
from quarterdeck.operators.targets import TRAIN_END, select_labelled_rows
from quarterdeck.plans.panel import build_fundamentals
from quarterdeck.runtime import materialize
from quarterdeck.sources.csv_files import write_csv, write_reports
from quarterdeck.sources.files import require_empty_folder
from quarterdeck.sources.loaders import load_prices, parse_symbol_list
from quarterdeck.sources.tables import write_table


def write_coverage_audit(
    listings: DataFrame,
    raw_facts: DataFrame,
    raw_prices: DataFrame,
    news: DataFrame,
    folder: str,
) -> DataFrame:
    """Write and return the per-stock ``coverage`` table, and write ``status_counts`` as CSV."""
    require_empty_folder(listings.sparkSession, folder)
    panel = materialize(build_fundamentals(raw_facts).select(*QUARTER_KEY))
    bars = quarterly_returns(load_prices(raw_prices))
    coverage = compute_universe_coverage(parse_symbol_list(listings), bars, panel, news)
    saved_coverage = write_table(coverage, f"{folder}/coverage")
    write_csv(count_by_status(saved_coverage), f"{folder}/status_counts")
    return saved_coverage


def screen_features(
    panel: DataFrame,
    folder: str,
    features: Sequence[str] = ALL_FEATURES,
    train_end: date = TRAIN_END,
) -> DataFrame:
    """Write and return each feature's quarterly rank ``correlations``, and write a ``summary``."""
    require_empty_folder(panel.sparkSession, folder)
    labelled = materialize(select_labelled_rows(panel, train_end))
    correlations = materialize(compute_rank_correlations(labelled, features))
    summary = summarise_correlations(correlations)
    write_reports({"correlations": correlations, "summary": summary}, folder)
    return correlations


def write_redundancy_audit(
    panel: DataFrame,
    folder: str,
    features: Sequence[str] = ALL_FEATURES,
    train_end: date = TRAIN_END,
    redundant_from: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Write pairwise feature correlations to ``pairs`` and the feature selection to ``choice``.

    Uses only the training period, so the selection does not leak test data. Returns the pairwise
    correlations.
    """
    require_empty_folder(panel.sparkSession, folder)
    train_df = materialize(
        select_labelled_rows(panel, train_end).filter("split = 'train'")
    )
    pairs = materialize(
        compute_pairwise_correlations(train_df, features, redundant_from)
    )
    write_reports(
        {"pairs": pairs, "choice": select_non_redundant_features(pairs, features)},
        folder,
    )
    return pairs
