"""The command line: ``python -m quarterdeck COMMAND``, or the same under ``spark-submit``.

An input path that ends in ``.parquet`` is read as Parquet, and any other as headed CSV.
"""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.models import families
from quarterdeck.models.search import ModelSearch, digest
from quarterdeck.operators import labelling
from quarterdeck.operators.features import ALL_FEATURES, FEATURE_SETS
from quarterdeck.operators.feeds import ingest_counts
from quarterdeck.operators.lexicon import Lexicon
from quarterdeck.operators.portfolio import TOP_K
from quarterdeck.operators.reasons import DEFAULT_WORDING, Wording
from quarterdeck.operators.redundancy import REDUNDANCY_THRESHOLD
from quarterdeck.operators.requests import SearchPlan, pending_requests, request_plan
from quarterdeck.operators.targets import TRAIN_END, select_labelled_rows
from quarterdeck.plans import audits, collection, studies
from quarterdeck.plans.dashboard import write_dashboard
from quarterdeck.plans.labelling import label_with_text_model, write_labelled_headlines
from quarterdeck.plans.look_ahead import look_ahead_backtest
from quarterdeck.plans.panel import (
    build_hindsight_and_pit_panels,
    build_news_counts,
    build_panel,
    parse_labeller_headlines,
)
from quarterdeck.plans.publishing import train_and_publish
from quarterdeck.plans.quarantine import quarantine_inputs
from quarterdeck.plans.refresh import STAGES, QuarterlyRefresh
from quarterdeck.plans.source_study import compare_sources
from quarterdeck.plans.walk_forward import walk_forward_portfolio
from quarterdeck.queries.catalogue import REPORTS
from quarterdeck.session import build_session
from quarterdeck.sources.csv_files import read_csv, write_csv
from quarterdeck.sources.headline_store import HeadlineStore
from quarterdeck.sources.loaders import (
    load_required_symbols,
    load_headlines,
    load_prices,
    parse_symbol_list,
)
from quarterdeck.sources.published import Publication
from quarterdeck.sources.tables import open_input, write_table
from quarterdeck.streaming.expiry import expiring_dedup_stream, read_state_counts
from quarterdeck.streaming.filings import current_facts, upsert_stream
from quarterdeck.streaming.headlines import count_stream, current_counts, dedup_stream
from quarterdeck.streaming.landing import read_batches, read_landing_stream
from quarterdeck.streaming.prices import current_bars, refresh_stream

_MAX_DISPLAY_ROWS = 40

# Each labelling rule with the options that name its inputs.
_LABELLING_RULES = {
    "lexicon": (labelling.label_by_lexicon, ["lexicon"]),
    "neutral-band": (labelling.label_by_neutral_band, ["scores"]),
    "top-class": (labelling.label_by_top_class, ["scores"]),
    "gated": (labelling.label_by_gate, ["scores"]),
    "calibrated": (labelling.label_by_calibration, ["scores", "lexicon"]),
}

# Each stream with the raw table that it reads, how it starts, and how its result is read.
_STREAMS = {
    "stories": ("headlines", dedup_stream, read_batches),
    "news-counts": ("labelled_headlines", count_stream, current_counts),
    "filings": ("filing_facts", upsert_stream, current_facts),
    "bars": ("price_bars", refresh_stream, current_bars),
}


def _build_search_plan(args: Namespace) -> SearchPlan:
    limits = (args.window_months, args.item_cap, args.ticker_limit)
    return SearchPlan(args.since, args.until, *limits, args.feed_host)


def _load_facts_and_prices(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return open_input(spark, args.facts), open_input(spark, args.prices)


def _load_news(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return args.sentiment and build_news_counts(
        open_input(spark, args.sentiment, None), args.labeller
    )


def _load_panel(
    spark: SparkSession, args: Namespace, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    raw = *_load_facts_and_prices(spark, args), _load_news(spark, args)
    return build_panel(*raw, features, args.point_in_time)


def _select_model_families(
    args: Namespace, forest_only: bool = False
) -> list[families.ModelFamily]:
    if forest_only:
        return [families.QUICK_CORE_FOREST if args.quick else families.CORE_FOREST]
    return list(families.QUICK_FAMILIES if args.quick else families.ALL_FAMILIES)


def plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the searches that are still to be fetched."""
    symbols = load_required_symbols(open_input(spark, args.symbols, "list_pos"))
    ledger = HeadlineStore(spark, args.store).ledger()
    write_csv(
        pending_requests(request_plan(symbols, _build_search_plan(args)), ledger),
        args.out,
    )
    return read_csv(spark, args.out)


def collect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Collect landed search responses into a headline store."""
    job = {
        "fresh": collection.collect_afresh,
        "append": collection.collect_new,
        "resume": collection.collect_pending,
    }[args.mode]
    listings = open_input(spark, args.symbols, "list_pos")
    store = HeadlineStore(spark, args.store, args.per_ticker)
    added = job(
        listings, spark.read.parquet(args.payloads), _build_search_plan(args), store
    )
    return ingest_counts(added).filter("grain IN ('total', 'ticker')").orderBy("ticker")


def label(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label headlines by word list or from a text model's scores."""
    rule, needs = _LABELLING_RULES[args.rule]
    if missing := [name for name in needs if getattr(args, name) is None]:
        raise ValueError(f"the rule {args.rule} needs --{missing[0]}")
    openers = {
        "scores": lambda: spark.read.parquet(args.scores),
        "lexicon": lambda: Lexicon(open_input(spark, args.lexicon, row_id=None)),
    }
    headlines = load_headlines(open_input(spark, args.headlines, "headline_id"))
    write_labelled_headlines(
        rule(headlines, *[openers[name]() for name in needs]), args.out
    )
    return read_csv(spark, f"{args.out}/distribution")


def classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label headlines with an exported two- or three-class text model."""
    class_map = dict(pair.rsplit("=", 1) for pair in args.class_map)
    label_with_text_model(
        spark, args.headlines, args.model, args.fallback, args.out, class_map
    )
    return read_csv(spark, f"{args.out}/distribution")


def quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set aside the lines of the raw inputs that loading would drop or blank."""
    paths = {
        "filing_facts": args.facts,
        "price_bars": args.prices,
        "labelled_headlines": args.sentiment,
    }
    raw_inputs = {name: open_input(spark, path) for name, path in paths.items() if path}
    quarantine_inputs(raw_inputs, args.out)
    return read_csv(spark, f"{args.out}/line_counts")


def panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the feature panel as a Parquet table."""
    built = _load_panel(spark, args, FEATURE_SETS[args.features])
    return write_table(built, args.out).groupBy("quarter").count().orderBy("quarter")


def study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune models on filings and prices, and report on the held-out quarters."""
    features = FEATURE_SETS.get(args.kind, FEATURE_SETS["core6"])
    raw = _load_facts_and_prices(spark, args)
    labelled = select_labelled_rows(
        build_panel(*raw, None, features, args.point_in_time), args.train_end
    )
    origin = digest(*raw, args.point_in_time, args.train_end)
    folder = args.search or f"{args.out}/search"
    search = ModelSearch(
        spark, folder, args.max_fits, origin, max_seconds=args.max_seconds
    )
    options = {"k": args.top_k, "search": search}
    if args.kind in FEATURE_SETS:
        return studies.compare_models(
            labelled, features, args.out, _select_model_families(args), **options
        )
    job = (
        studies.five_class_study
        if args.kind == "five-class"
        else studies.forest_backtest
    )
    return job(
        labelled, args.out, *_select_model_families(args, forest_only=True), **options
    )


def progress(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show how far a running or stopped model search has come, and which candidates lead."""
    contests = ModelSearch(spark, args.search).progress()
    return contests.orderBy("news_source", "model_name", "contest").drop("contest")


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay the quarterly job over the held-out quarters and compound its returns."""
    portfolio = walk_forward_portfolio(
        _load_panel(spark, args), args.out, args.top_k, args.train_end
    )
    return portfolio.drop("long_tickers", "short_tickers").orderBy("quarter")


def hindsight(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backtest the published model with and without filings that came after each quarter's end."""
    panels = build_hindsight_and_pit_panels(
        *_load_facts_and_prices(spark, args), _load_news(spark, args)
    )
    comparison = look_ahead_backtest(*panels, args.out, args.top_k, args.train_end)
    return comparison.drop("long_tickers", "short_tickers").orderBy("quarter", "panel")


def screen(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure how well each feature ranks next quarter's returns, without fitting a model."""
    audits.screen_features(_load_panel(spark, args), args.out, train_end=args.train_end)
    return read_csv(spark, f"{args.out}/summary")


def redundancy(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the features that rank the stocks just as another does in every training quarter."""
    options = {"train_end": args.train_end, "redundant_from": args.min_corr}
    audits.write_redundancy_audit(_load_panel(spark, args), args.out, **options)
    return (
        read_csv(spark, f"{args.out}/choice")
        .filter("is_kept = 'false'")
        .drop("is_kept")
    )


def coverage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show which stocks the model never scores and why, and whose headlines never reach it."""
    listings = open_input(spark, args.symbols, "list_pos")
    audits.write_coverage_audit(
        listings,
        *_load_facts_and_prices(spark, args),
        _load_news(spark, args),
        args.out,
    )
    return read_csv(spark, f"{args.out}/status_counts")


def sources(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare sentiment sources, each given as NAME=PATH, across all model families."""
    paths = dict(source.split("=", 1) for source in args.sentiment)
    return compare_sources(
        *_load_facts_and_prices(spark, args),
        {name: partial(open_input, spark, path, None) for name, path in paths.items()},
        args.out,
        _select_model_families(args),
        k=args.top_k,
        train_end=args.train_end,
        max_fits=args.max_fits,
        max_seconds=args.max_seconds,
    ).comparison


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on all history and publish the latest quarter's picks."""
    train_and_publish(
        *_load_facts_and_prices(spark, args),
        open_input(spark, args.sentiment, None),
        args.out,
        top_k=args.top_k,
        min_prob=args.min_prob,
        labeller=args.labeller,
        source_name=args.sentiment,
        quarter=args.quarter,
    )
    return Publication(spark, args.out).read_picks().drop("contrib")


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or continue the whole refresh over a data folder, scoring with its saved trees."""
    searches = _build_search_plan(args)
    store = HeadlineStore(spark, args.store)
    job = QuarterlyRefresh(
        args.data, searches, store, args.out, args.top_k, args.min_prob
    )
    return job.run(args.through)


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the dashboard's tables for published picks, and answer chat messages."""
    own_words = args.wording and Wording(
        **json.loads(Path(args.wording).read_text("utf-8"))
    )
    return write_dashboard(
        Publication(spark, args.published),
        args.out,
        own_words or DEFAULT_WORDING,
        symbols=args.symbols
        and parse_symbol_list(open_input(spark, args.symbols, "list_pos")),
        prices=args.prices and load_prices(open_input(spark, args.prices)),
        headlines=args.sentiment
        and parse_labeller_headlines(open_input(spark, args.sentiment), args.labeller),
        messages=args.messages and open_input(spark, args.messages, "message_id"),
    ).cards


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table current from a folder in which Parquet files land."""
    table, start, read = _STREAMS[args.kind]
    start(
        read_landing_stream(spark, args.landing, table), args.out, args.every
    ).awaitTermination()
    return read(spark, args.out)


def suppress(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pass on each story of landing search responses, unless it has just been seen."""
    horizon = (
        None if args.horizon_hours is None else timedelta(hours=args.horizon_hours)
    )
    payloads = read_landing_stream(spark, args.landing, "feed_payloads")
    query = expiring_dedup_stream(
        payloads, args.out, args.every, horizon, feed_host=args.feed_host
    )
    query.awaitTermination()
    return read_state_counts(spark, args.out).orderBy("batch", ascending=False)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made reports over a data folder."""
    result = REPORTS[args.name](spark, args.data)
    return write_table(result, args.out) if args.out else result


def build_parser() -> ArgumentParser:
    """The commands and their options. A parsed command holds its function as ``job``."""
    groups = [ArgumentParser(add_help=False) for _ in range(8)]
    searching, market, news, timing, ranking, splitting, tuning, picking = groups
    searching.add_argument("--since", default="2006-01-01")
    searching.add_argument("--until", default=datetime.now(UTC).date())
    searching.add_argument(
        "--window-months", type=int, default=SearchPlan.window_months
    )
    searching.add_argument("--item-cap", type=int, default=SearchPlan.item_cap)
    searching.add_argument(
        "--ticker-limit", type=int, help="only the first symbols, for a trial"
    )
    searching.add_argument("--feed-host", default=SearchPlan.feed_host)
    market.add_argument("--facts", required=True)
    market.add_argument("--prices", required=True)
    ranking.add_argument("--top-k", type=int, default=TOP_K)
    news.add_argument("--sentiment")
    news.add_argument("--labeller")
    timing.add_argument(
        "--point-in-time", action="store_true", help="use no filing before its day"
    )
    splitting.add_argument("--train-end", type=date.fromisoformat, default=TRAIN_END)
    tuning.add_argument("--quick", action="store_true", help="search small grids")
    tuning.add_argument(
        "--max-fits", type=int, help="stop after so many; the next run goes on"
    )
    tuning.add_argument(
        "--max-seconds", type=float, help="start no fit after so long a search"
    )
    picking.add_argument(
        "--min-prob", type=float, default=0.0, help="the least for a long pick"
    )

    parser = ArgumentParser(prog="quarterdeck", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable, paths: str, *groups: ArgumentParser) -> ArgumentParser:
        sub = commands.add_parser(job.__name__, parents=list(groups), help=job.__doc__)
        sub.set_defaults(job=job)
        for name in paths.split():
            sub.add_argument(f"--{name}", required=True)
        return sub

    command(plan, "symbols store out", searching)
    sub = command(collect, "symbols payloads store", searching)
    sub.add_argument("--mode", choices=["fresh", "append", "resume"], default="append")
    sub.add_argument(
        "--per-ticker", action="store_true", help="keep a story for each ticker"
    )
    sub = command(label, "headlines out")
    sub.add_argument("--rule", choices=_LABELLING_RULES, default="lexicon")
    sub.add_argument("--lexicon")
    sub.add_argument("--scores")
    sub = command(classify, "headlines model out")
    sub.add_argument(
        "--fallback", help="the folder of a model to use if the first fails to load"
    )
    sub.add_argument("--class-map", nargs="+", default=[], metavar="CLASS=SENTIMENT")
    sub = command(quarantine, "out")
    for name in ("facts", "prices", "sentiment"):
        sub.add_argument(f"--{name}")
    sub = command(panel, "out", market, news, timing)
    sub.add_argument("--features", choices=FEATURE_SETS, default="full63")
    sub = command(study, "out", market, timing, ranking, splitting, tuning)
    sub.add_argument("kind", choices=["five-class", "backtest", "trend29", "volume53"])
    sub.add_argument(
        "--search", help="the search folder of an earlier run, to take over its fits"
    )
    command(progress, "search")
    command(replay, "out", market, news, timing, ranking, splitting)
    command(hindsight, "out", market, news, ranking, splitting)
    command(screen, "out", market, news, timing, splitting)
    sub = command(redundancy, "out", market, news, timing, splitting)
    sub.add_argument("--min-corr", type=float, default=REDUNDANCY_THRESHOLD)
    command(coverage, "symbols sentiment out", market).add_argument("--labeller")
    sub = command(sources, "out", market, ranking, splitting, tuning)
    sub.add_argument("--sentiment", nargs="+", required=True, metavar="NAME=PATH")
    sub = command(publish, "sentiment out", market, ranking, picking)
    sub.add_argument("--labeller")
    sub.add_argument(
        "--quarter", type=date.fromisoformat, help="its last day; else the latest"
    )
    sub = command(refresh, "data store out", searching, ranking, picking)
    sub.add_argument("--through", choices=STAGES, default=STAGES[-1])
    sub = command(dashboard, "published out")
    for name in ("symbols", "prices", "sentiment", "labeller", "messages"):
        sub.add_argument(f"--{name}")
    sub.add_argument(
        "--wording", help="a JSON file with 'phrases' and 'labels' by metric"
    )
    sub = command(stream, "landing out")
    sub.add_argument("kind", choices=_STREAMS)
    sub.add_argument(
        "--every", help="such as '10 minutes'; without it, stop once caught up"
    )
    sub = command(suppress, "landing out")
    sub.add_argument(
        "--horizon-hours", type=float, help="forget a story after so long without it"
    )
    sub.add_argument(
        "--every", help="such as '10 minutes'; without it, stop once caught up"
    )
    sub.add_argument("--feed-host", default=SearchPlan.feed_host)
    sub = command(report, "data")
    sub.add_argument("name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS))
    sub.add_argument("--out", help="store the whole result here as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and show the start of its result."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(level=logging.WARNING)
    args.job(build_session(), args).show(_MAX_DISPLAY_ROWS, truncate=False)
