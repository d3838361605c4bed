"""Ingest landed search responses into the headline store by full, incremental or resumed load.

Fetching is left to any tool that runs the requests from ``request_plan`` and lands the
responses. A request is recorded in the ledger only after its stories are stored, and stories are
deduplicated against the store, so a job can safely be interrupted at any point.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.operators.feeds import (
    filter_failed_requests,
    deduplicate_stories,
    filter_new_stories,
    parse_payloads,
    summarise_requests,
    window_items,
)
from quarterdeck.operators.requests import (
    SearchPlan,
    filter_pending_payloads,
    filter_planned_payloads,
)
from quarterdeck.runtime import materialize, run_concurrently
from quarterdeck.sources.headline_store import HeadlineStore
from quarterdeck.sources.loaders import load_required_symbols


def collect_afresh(
    listings: DataFrame, payloads: DataFrame, plan: SearchPlan, store: HeadlineStore
) -> DataFrame:
    """Overwrite the store and its ledger from ``payloads``, and return the stories."""
    planned_payloads = filter_planned_payloads(
        payloads, load_required_symbols(listings), plan
    )
    stories, outcomes = _parse_batch(planned_payloads, plan, store)
    store.replace(stories)
    _record_outcomes(outcomes, store)
    return stories


def collect_new(
    listings: DataFrame, payloads: DataFrame, plan: SearchPlan, store: HeadlineStore
) -> DataFrame:
    """Append and return the stories that are not already in the store. Idempotent."""
    return _commit_batch(
        filter_planned_payloads(payloads, load_required_symbols(listings), plan),
        plan,
        store,
    )


def collect_pending(
    listings: DataFrame,
    payloads: DataFrame,
    plan: SearchPlan,
    store: HeadlineStore,
    n_commits: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """Append new stories from requests not yet in the ledger, in up to ``n_commits`` batches.

    Each batch parses, stores and records the next range of the symbol list. A story is assigned to
    the first listed ticker that has it, so no batch depends on a later one. ``stop_after`` limits
    the run to that many batches and must be at least 1; the next run parses only the remainder.
    Returns the stories appended by this run.
    """
    planned_payloads = filter_planned_payloads(
        payloads, load_required_symbols(listings), plan
    )
    ledger = store.ledger()
    pending = filter_pending_payloads(planned_payloads, ledger)
    checked_files = ledger.inputFiles()
    predicates = _split_into_ranges(pending, n_commits)[:stop_after]
    batches = [
        _commit_batch(pending.filter(predicate), plan, store, checked_files)
        for predicate in predicates
    ]
    return reduce(DataFrame.union, batches)


def _split_into_ranges(payloads: DataFrame, n_ranges: int) -> list[Column]:
    """Return predicates for ascending ``list_pos`` ranges with roughly equal payload counts."""
    position = F.col("list_pos")
    percentiles = [i / n_ranges for i in range(1, n_ranges + 1)]
    (range_ends,) = payloads.select(F.percentile_approx(position, percentiles)).first()
    boundaries = sorted(set(range_ends or ()))[:-1]
    lower_bounds = [F.lit(True), *[position > boundary for boundary in boundaries]]
    upper_bounds = [*[position <= boundary for boundary in boundaries], F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def _commit_batch(
    payloads: DataFrame,
    plan: SearchPlan,
    store: HeadlineStore,
    checked_files: Sequence[str] = (),
) -> DataFrame:
    """Append the new stories from ``payloads``, and only then record their requests in the ledger.

    ``checked_files`` lists ledger files already known to contain none of those requests.
    """
    (stories, outcomes), index = run_concurrently(
        store.spark, lambda: _parse_batch(payloads, plan, store), store.index
    )
    if index:
        candidates = materialize(stories)
        stories = materialize(
            filter_new_stories(
                candidates, index.keys(candidates), store.key, trimmed=True
            )
        )
    store.append(stories)
    _record_outcomes(outcomes, store, checked_files)
    return stories


def _parse_batch(
    payloads: DataFrame, plan: SearchPlan, store: HeadlineStore
) -> tuple[DataFrame, DataFrame]:
    """Parse the payloads once and return the deduplicated stories and per-request outcomes."""
    parsed = materialize(parse_payloads(payloads))
    return deduplicate_stories(
        window_items(parsed, plan), store.key
    ), summarise_requests(parsed)


def _record_outcomes(
    outcomes: DataFrame, store: HeadlineStore, checked_files: Sequence[str] = ()
) -> None:
    run_concurrently(
        store.spark,
        lambda: store.record(outcomes.filter("succeeded"), checked_files),
        lambda: store.report_failures(filter_failed_requests(outcomes)),
    )
