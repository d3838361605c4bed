"""Tests that streaming jobs match batch results despite late data, restarts and batch replays."""

from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import functions as F

from quarterdeck.operators.lexicon import Lexicon
from quarterdeck.plans.panel import build_bars
from quarterdeck.runtime import materialize, small_table
from quarterdeck.sources.headline_store import HeadlineStore
from quarterdeck.streaming import expiry, filings, headlines, prices
from quarterdeck.streaming.landing import (
    LANDING_SCHEMAS,
    read_batches,
    read_landing_stream,
)
from tests.comparing import assert_rows_equal, to_records
from tests.feeds import LISTINGS_SCHEMA, SEARCH_PLAN, item, make_payload


def run_stream_with_replay(
    spark, tmp_path, table_name: str, start_query, *batches: list[tuple]
) -> str:
    """Run the job on each input batch, replay the last micro-batch and return the job directory."""
    landing_dir = str(tmp_path / "landing")
    job_dir = str(tmp_path / "job")
    for rows in batches:
        small_table(spark, rows, LANDING_SCHEMAS[table_name]).write.parquet(
            landing_dir, "append"
        )
        start_query(
            read_landing_stream(spark, landing_dir, table_name), job_dir
        ).awaitTermination()
    last_batch_id = max(
        int(path.name) for path in tmp_path.glob("job/progress/commits/[0-9]*")
    )
    for commit_file in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (tmp_path / "job/progress/commits" / commit_file).unlink()
    replay_query = start_query(
        read_landing_stream(spark, landing_dir, table_name), job_dir
    )
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0].batchId == last_batch_id
    return job_dir


def test_collect_stream_stores_new_stories_from_successful_responses(
    spark, table, tmp_path
):
    def start_query(stream, job_dir):
        listings = table([(1, "AA"), (2, "BB")], LISTINGS_SCHEMA)
        return headlines.collect_stream(
            stream, listings, SEARCH_PLAN, HeadlineStore(spark, job_dir)
        )

    job_dir = run_stream_with_replay(
        spark,
        tmp_path,
        "feed_payloads",
        start_query,
        [
            make_payload(5, "BB", item("shared")),
            make_payload(6, "AA", item("lost"), status=500),
        ],
        [make_payload(1, "AA", item("shared"), item("own"))],
    )
    stored_df = HeadlineStore(spark, job_dir).read()
    assert_rows_equal(
        stored_df.select("ticker", "title"), [("BB", "shared"), ("AA", "own")]
    )


def test_dedup_stream_emits_each_story_once(spark, tmp_path):
    job_dir = run_stream_with_replay(
        spark,
        tmp_path,
        "headlines",
        headlines.dedup_stream,
        [
            (7, "A", None, "one", "u"),
            (8, "B", None, " one", "u "),
            (9, "A", None, " ", "u"),
        ],
        [(1, "A", None, "one", "u"), (2, None, "never", "One", "u")],
    )
    assert_rows_equal(read_batches(spark, job_dir), [("one", "u", 7), ("One", "u", 2)])


def at_hour(hours: float) -> datetime:
    return datetime(2022, 1, 1) + timedelta(hours=hours)


def make_payload_at_hour(hours: float, *titles: str) -> tuple:
    *request, _, status, body = make_payload(1, "AA", *map(item, titles))
    return (*request, at_hour(hours).replace(tzinfo=UTC), status, body)


def test_expired_stories_are_reemitted_and_evicted_from_state(spark, tmp_path):
    microsecond_in_hours = 1 / 3.6e9
    job_dir = run_stream_with_replay(
        spark,
        tmp_path,
        "feed_payloads",
        partial(expiry.expiring_dedup_stream, horizon=timedelta(hours=24)),
        [
            make_payload_at_hour(0, "a", "a", "b", "c", "d"),
            *(make_payload_at_hour(hour, "hot") for hour in range(20)),
        ],
        [
            make_payload_at_hour(20, "a"),
            make_payload_at_hour(24 + microsecond_in_hours, "b"),
            make_payload_at_hour(43, "hot"),
            make_payload_at_hour(44, "a", "e"),
        ],
        [
            make_payload_at_hour(44, "e", "f"),
            make_payload_at_hour(70, "a", "c"),
            make_payload_at_hour(99, "c"),
        ],
    )
    hours_by_title = {
        "a": [0, 70],
        "b": [0, 24 + microsecond_in_hours],
        "c": [0, 70, 99],
        "d": [0],
        "hot": [0],
    }
    expected = [
        (t, at_hour(h))
        for t, hours in (hours_by_title | {"e": [44], "f": [44]}).items()
        for h in hours
    ]
    emitted_df = read_batches(spark, job_dir)
    assert_rows_equal(emitted_df.select("title", "fetched_at"), expected)
    assert_rows_equal(
        emitted_df.select("ticker", "ts").distinct(), [("AA", datetime(2020, 2, 1))]
    )

    state_sizes = [
        row.n_held
        for row in expiry.read_state_counts(spark, job_dir).orderBy("batch").collect()
    ]
    assert state_sizes == [5, 5, 6, 4, 6, 1]
    assert spark.read.format("statestore").load(f"{job_dir}/progress").count() == 1


def test_stories_sharing_a_state_key_expire_independently(spark, tmp_path):
    titles = [f"story {n}" for n in range(3_000)]
    job_dir = run_stream_with_replay(
        spark,
        tmp_path,
        "feed_payloads",
        partial(expiry.expiring_dedup_stream, horizon=timedelta(hours=24)),
        [
            make_payload_at_hour(0, *titles),
            make_payload_at_hour(20, *titles[:2_000]),
            make_payload_at_hour(30, *titles[:10], titles[-1]),
        ],
    )
    expected = [*((title, at_hour(0)) for title in titles), (titles[-1], at_hour(30))]
    assert_rows_equal(
        read_batches(spark, job_dir).select("title", "fetched_at"), expected
    )
    assert_rows_equal(
        expiry.read_state_counts(spark, job_dir),
        [(3_001, 0, 3_000, 0), (0, 999, 2_001, 1)],
    )
    assert spark.read.format("statestore").load(f"{job_dir}/progress").count() <= 1_024


def test_dedup_without_horizon_retains_state_and_accepts_late_data(spark, tmp_path):
    batches = [make_payload_at_hour(0, "a"), make_payload_at_hour(999, "a")], [
        make_payload_at_hour(5_000, "a"),
        make_payload_at_hour(1, "b"),
    ]
    job_dir = run_stream_with_replay(
        spark, tmp_path, "feed_payloads", expiry.expiring_dedup_stream, *batches
    )
    emitted_df = read_batches(spark, job_dir).select("title", "fetched_at")
    assert_rows_equal(emitted_df, [("a", at_hour(0)), ("b", at_hour(1))])
    assert_rows_equal(
        expiry.read_state_counts(spark, job_dir).select("batch", "n_held"),
        [(0, 1), (1, 2)],
    )


def test_label_stream_labels_each_headline_once(spark, table, tmp_path):
    lexicon = Lexicon(
        table([("good", "word", 1.0)], "token string, kind string, valence double")
    )
    job_dir = run_stream_with_replay(
        spark,
        tmp_path,
        "headlines",
        lambda stream, output_dir: headlines.label_stream(stream, lexicon, output_dir),
        [(2, "A", None, "good", "u")],
        [(1, "A", None, "good", "u"), (3, "A", None, None, None)],
    )
    labels_df = read_batches(spark, job_dir).select(
        "headline_id", "compound", "sentiment"
    )
    assert_rows_equal(
        labels_df, [(1, 0.25, "positive"), (2, 0.25, "positive"), (3, 0.0, "neutral")]
    )


def test_count_stream_includes_late_headlines(spark, tmp_path):
    def make_headline(ticker, published, sentiment):
        return (0, "x", ticker, published, None, None, sentiment)

    job_dir = run_stream_with_replay(
        spark,
        tmp_path,
        "labelled_headlines",
        headlines.count_stream,
        [
            make_headline("A", "2010-01-01", "positive"),
            make_headline("B", "2010-01-01", None),
            make_headline("A", "2022-01-01", "?"),
        ],
        [
            make_headline(" a", "2010-02-01", "Negative"),
            make_headline("A", "soon", "negative"),
        ],
    )
    q1_2010 = date(2010, 3, 31)
    q1_2022 = date(2022, 3, 31)
    expected = [
        ("A", q1_2010, 2, 1, 1, 0, 0),
        ("B", q1_2010, 1, 0, 0, 0, 0),
        ("A", q1_2022, 1, 0, 0, 0, 0),
    ]
    assert_rows_equal(
        headlines.current_counts(spark, job_dir).drop("labeller"), expected
    )


def test_older_filing_does_not_overwrite_tombstone(spark, tmp_path):
    def make_fact(line_no, ticker, value, filed):
        return (line_no, ticker, "Assets", value, None, "2020-03-31", filed)

    job_dir = run_stream_with_replay(
        spark,
        tmp_path,
        "filing_facts",
        filings.upsert_stream,
        [
            make_fact(5, "A", "N/A", "2020-08-01"),
            make_fact(6, "B", "1", "2020-05-01"),
            make_fact(7, "C", "3", None),
        ],
        [make_fact(8, "A", "100", "2020-05-01"), make_fact(1, "B", "2", "2020-08-01")],
    )
    facts_df = filings.current_facts(spark, job_dir)
    latest_filed = datetime(2020, 8, 1)
    expected = [
        ("A", None, latest_filed, True),
        ("B", 2.0, latest_filed, False),
        ("C", 3.0, None, False),
    ]
    assert_rows_equal(facts_df.select("ticker", "val", "filed", "erased"), expected)


def test_late_bar_updates_its_quarter_next_quarter_and_market_return(
    spark, table, tmp_path
):
    days = ["01-10", "02-10", "07-10", "08-10", "10-10", "11-10"]
    on_time_rows = [
        (10 * i + j, ticker, f"2020-{day}", str(10 + i * i + j), "5")
        for i, day in enumerate(days)
        for j, ticker in enumerate("AB")
    ]
    late_rows = [(90, "A", "2020-03-30", "20", "1"), (91, "B", "2020-10-01", "7", None)]
    job_dir = run_stream_with_replay(
        spark,
        tmp_path,
        "price_bars",
        prices.refresh_stream,
        [(99, "A", "unreadable", "1", "1")],
        on_time_rows,
        [*late_rows, on_time_rows[0]],
    )
    batch_result_df = build_bars(
        table(on_time_rows + late_rows, LANDING_SCHEMAS["price_bars"])
    )
    expected = map(
        dict.values, to_records(batch_result_df.drop("mkt_ret", "n_tickers"))
    )
    assert_rows_equal(prices.current_bars(spark, job_dir), expected)


def test_batch_recomputes_only_affected_partitions_and_tickers(spark, table, tmp_path):
    def ingest_batch(*rows):
        table(rows, LANDING_SCHEMAS["price_bars"]).write.parquet(
            f"{tmp_path}/landing", "append"
        )
        stream = read_landing_stream(spark, f"{tmp_path}/landing", "price_bars")
        prices.refresh_stream(stream, f"{tmp_path}/job").awaitTermination()

    days = ["01-10", "04-10", "04-11"]
    ingest_batch(
        *[
            (n, "AB"[n % 2], f"2020-{days[n // 2]}", str(10 + n * n), "5")
            for n in range(6)
        ]
    )
    table_dir = tmp_path / "job/quarterly/rows"
    q1_files = set(table_dir.glob("quarter=2020-03-31/*"))
    q2_path = str(table_dir / "quarter=2020-06-30")
    # Write a sentinel volatility, which survives only for tickers that are not recomputed.
    sentinel_df = materialize(
        spark.read.parquet(q2_path).withColumn("ret_vol_q", F.lit(-1.0))
    )
    sentinel_df.write.parquet(q2_path, "overwrite")
    ingest_batch((9, "A", "2020-04-12", "30", "5"))
    assert set(table_dir.glob("quarter=2020-03-31/*")) == q1_files
    assert_rows_equal(
        spark.read.parquet(q2_path).filter("ret_vol_q < 0").select("ticker"), [("B",)]
    )
