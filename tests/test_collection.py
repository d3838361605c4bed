"""Test request planning, feed parsing and the headline store."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime
from itertools import groupby
from unittest.mock import Mock

import pytest

from quarterdeck.operators import feeds
from quarterdeck.operators.requests import (
    REQUEST_KEY,
    SearchPlan,
    pending_requests,
    request_plan,
)
from quarterdeck.plans.collection import collect_afresh, collect_new, collect_pending
from quarterdeck.queries import collection as reports
from quarterdeck.sources.csv_files import read_csv, write_csv
from quarterdeck.sources.headline_store import STORE_SCHEMA, HeadlineStore
from quarterdeck.sources.loaders import load_required_symbols
from tests import by_hand
from tests.comparing import assert_rows_equal
from tests.feeds import (
    LISTINGS_SCHEMA,
    PAYLOADS_SCHEMA,
    SEARCH_PLAN,
    SPRING,
    WINTER,
    item,
    make_payload,
)

FEBRUARY_TIMESTAMP = "2020-02-01T00:00:00+00:00"


@pytest.fixture
def store(spark, tmp_path):
    return HeadlineStore(spark, str(tmp_path / "store"))


@pytest.fixture
def listings(table):
    return table(
        [(1, "zz"), (2, "AA"), (3, "BB"), (4, "CC"), (5, "ZZ")], LISTINGS_SCHEMA
    )


def test_windows_split_on_month_boundaries():
    boundaries = [
        date(2024, 2, 15),
        date(2024, 5, 1),
        date(2024, 8, 1),
        date(2024, 9, 11),
    ]
    assert SearchPlan("2024-02-15", "2024-09-10").windows() == list(
        zip(boundaries, boundaries[1:])
    )
    assert len(SearchPlan("2024-01-31", "2024-03-01", window_months=0).windows()) == 3


def test_search_plan_rejects_invalid_date():
    with pytest.raises(ValueError, match="until"):
        SearchPlan("2024-01-01", "2024-02-30")


def test_request_plan_handles_ticker_limit_and_empty_date_range(listings):
    symbols = load_required_symbols(listings)
    limited = request_plan(symbols, replace(SEARCH_PLAN, ticker_limit=1)).select(
        *REQUEST_KEY
    )
    assert_rows_equal(limited, [("ZZ", *WINTER), ("ZZ", *SPRING)])
    assert_rows_equal(request_plan(symbols, SearchPlan("2020-02-02", "2020-02-01")), [])


def test_drops_malformed_documents_and_items(table):
    # Synthetic responses that are intentionally malformed.
    duplicate_title_xml = (
        "<item><title><![CDATA[ <b> ]]>&amp;</title><title>2nd</title><link>u</link>"
    )
    valid = make_payload(
        1,
        "AA",
        item(" "),
        item("undated", "recently"),
        "<item/>",
        f"{duplicate_title_xml}<pubDate>Sat, 1 Feb 2020 01:00:00 +0100</pubDate></item>",
    )
    bodies = [
        valid[-1][:-3],
        valid[-1] + "junk",
        valid[-1].replace("&amp;", "&nbsp;"),
        "",
        None,
    ]
    bodies += [valid[-1] * 2, valid[-1] + "<x/>", valid[-1].replace("2nd", "<b>")]
    malformed = [(i, *valid[1:-1], body) for i, body in enumerate(bodies, 2)]
    rows = [valid, *malformed, make_payload(99, "AA", item("a"), status=503)]
    items = feeds.feed_items(feeds.parse_payloads(table(rows, PAYLOADS_SCHEMA)))
    expected = [(1, 4, "<b> &", "u", datetime(2020, 2, 1))]
    assert_rows_equal(
        items.select("payload_id", "item_pos", "title", "link", "ts"), expected
    )


def test_parses_items_from_unusual_well_formed_documents(table):
    *request, body = make_payload(1, "AA", item("a"))
    bodies = {
        "a": f'<?xml version="1.0"?>{body}<!-- > --> <?end ?>\n',
        "x bold & <i>": body.replace(
            ">a<", '>x <b c="1">bo<br/>ld</b> &amp; <![CDATA[<i>]]><'
        ),
        "</rss>": body.replace(">a<", "><![CDATA[</rss>]]><"),
        "rootless": f"<feed><channel/>{item('rootless')}</feed>",
    }
    rows = [(*request, text) for text in [*bodies.values(), "<html><p>Busy</p></html>"]]
    parsed = feeds.parse_payloads(table(rows, PAYLOADS_SCHEMA))
    assert parsed.filter("items IS NULL").isEmpty()
    assert_rows_equal(feeds.feed_items(parsed).select("title"), zip(bodies))


def test_items_at_any_depth_match_reference_parser(table):
    nested_item = item("outer").replace(
        "<link>", f"<item a='/>'/>{item('inner')}<link>"
    )
    doctype = f"""<!DOCTYPE rss [<!ENTITY co "A &amp; &b;"><!ENTITY b 'B'> <!-- ]> -->
        <!ENTITY whole "{item("from an entity")}">]>"""
    entity_item = item("x").replace(
        ">x<", ">&co; <![CDATA[&co;</item>]]> and<!-- <item> --> more<"
    )
    namespaced_item = item("own").replace("<title>", "<m:title>other</m:title><title>")
    bodies = [
        f"<rss>{item('before')}<channel>{item('in')}</channel>{item('after')}</rss>",
        f"<rss><channel>{item('a')}<group>{item('deeper')}</group>{item('c')}</channel></rss>",
        f"<?xml version='1.0'?>{doctype}<rss><channel>{entity_item}&whole;&whole;</channel></rss>",
        f"<rss><channel>{nested_item}</channel></rss>",
        f"<feed xmlns='urn:a' xmlns:m='urn:m'><m:item/>{namespaced_item}</feed>",
        f"\ufeff<?xml version='1.0'?>{item('the root')}",
        f"<!DOCTYPE rss [<!ENTITY other 'x'>]><rss><channel>{entity_item}</channel></rss>",
        f"<!DOCTYPE rss [<!ENTITY co '&co;'>]><rss><channel>{entity_item}</channel></rss>",
    ]
    payloads = table(
        [(*make_payload(n, "AA")[:-1], body) for n, body in enumerate(bodies)],
        PAYLOADS_SCHEMA,
    )
    expected = [
        feed_item
        for row in payloads.collect()
        for feed_item in by_hand.feed_items(row.asDict())
    ]
    columns = "payload_id item_pos title link ts"
    actual = feeds.feed_items(feeds.parse_payloads(payloads.repartition(2))).select(
        *columns.split()
    )
    assert_rows_equal(actual, by_hand.select_columns(expected, columns))
    assert len(expected) == 13


def test_parser_does_not_load_external_entities_or_dtds(table, tmp_path):
    (tmp_path / "local.txt").write_text("private")
    (tmp_path / "local.dtd").write_text(
        "not a definition, so reading it would break the document"
    )
    external_refs = (
        f'SYSTEM "{tmp_path}/local.dtd" [<!ENTITY leak SYSTEM "{tmp_path}/local.txt">]'
    )
    body = f"<!DOCTYPE rss {external_refs}><rss>{item('x').replace('>x<', '>a&leak;b<')}</rss>"
    parsed = feeds.parse_payloads(
        table([(*make_payload(1, "AA")[:-1], body)], PAYLOADS_SCHEMA)
    )
    assert_rows_equal(feeds.feed_items(parsed).select("title"), [("ab",)])


def test_item_cap_keeps_latest_items_within_window(table):
    pub_dates = [
        "2020-04-01",
        "2020-01-01",
        "2020-03-31T23:59:59Z",
        "2020-01-01",
        "2019-12-31",
    ]
    parsed = feeds.parse_payloads(
        table(
            [make_payload(1, "AA", *[item("a", d) for d in pub_dates])], PAYLOADS_SCHEMA
        )
    )
    capped = feeds.window_items(parsed, replace(SEARCH_PLAN, item_cap=2))
    assert_rows_equal(capped.select("item_pos"), [(2,), (3,)])


def test_collect_afresh_overwrites_store_and_reports_failures(
    spark, table, listings, store
):
    write_csv(
        table([("OLD", FEBRUARY_TIMESTAMP, "old", "u")], STORE_SCHEMA),
        store.headlines_path,
    )
    title = 'Says "no",\nthen yes'
    rows = [
        make_payload(1, "AA", item(title, "2020-03-01")),
        make_payload(2, "ZZ", item(title)),
        make_payload(3, "BB", status=500),
        make_payload(4, "CC", status=429),
        make_payload(5, "CC"),
        make_payload(6, "UNLISTED", item("other")),
    ]
    collect_afresh(listings, table(rows, PAYLOADS_SCHEMA), SEARCH_PLAN, store)
    assert_rows_equal(
        store.read(), [("ZZ", FEBRUARY_TIMESTAMP, title, "https://a.example/1")]
    )
    assert_rows_equal(store.ledger().select("ticker"), [("AA",), ("ZZ",), ("CC",)])
    failed = read_csv(spark, f"{store.folder}/failed_requests").drop("reported_at")
    assert_rows_equal(failed, [("BB", "2020-01-01", "2020-04-01", "1", "500")])


def test_collect_new_is_idempotent(table, listings, store, as_if_large):
    existing_rows = [("BB", "unreadable", " known\xa0", "https://a.example/1")] * 2
    write_csv(table(existing_rows, STORE_SCHEMA), store.headlines_path)
    rows = [
        make_payload(1, "AA", item("known"), item("Known")),
        make_payload(2, "BB", status=None),
    ]
    payloads = table(rows, PAYLOADS_SCHEMA)
    assert_rows_equal(
        collect_new(listings, payloads, SEARCH_PLAN, store).select("title"),
        [("Known",)],
    )
    files = sorted(store.read().inputFiles())
    assert collect_new(listings, payloads, SEARCH_PLAN, store).isEmpty()
    assert sorted(store.read().inputFiles()) == files
    assert store.ledger().count() == 1
    assert read_csv(store.spark, f"{store.folder}/failed_requests").count() == 1
    assert_rows_equal(
        store.read(),
        [*existing_rows, ("AA", FEBRUARY_TIMESTAMP, "Known", "https://a.example/1")],
    )


def test_retry_after_failure_between_store_and_ledger_writes_adds_no_duplicates(
    table, listings, store, monkeypatch
):
    rows = [
        make_payload(i, t, item(t), item("shared"))
        for i, t in enumerate(["ZZ", "AA", "BB", "CC"])
    ]
    payloads = table(
        [*rows, make_payload(9, "AA", window=SPRING, status=500)], PAYLOADS_SCHEMA
    )
    store.record(payloads.filter("ticker = 'ZZ'"))
    original_record = HeadlineStore.record

    def fail_after_stories_written(self, *args):
        if not self.read().isEmpty():
            raise InterruptedError
        original_record(self, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HeadlineStore, "record", fail_after_stories_written)
        collect_pending(listings, payloads, SEARCH_PLAN, store, n_commits=2)
    collect_pending(listings, payloads, SEARCH_PLAN, store, n_commits=2)
    expected = [("AA", "AA"), ("AA", "shared"), ("BB", "BB"), ("CC", "CC")]
    assert_rows_equal(store.read().select("ticker", "title"), expected)
    assert_rows_equal(store.ledger().select(*REQUEST_KEY), [row[1:4] for row in rows])


def test_request_is_recorded_only_after_all_its_stories_are_written(
    spark, table, tmp_path
):
    store = HeadlineStore(spark, str(tmp_path))
    tickers = ["DD", "CC", "BB", "AA"]
    listings = table(enumerate(tickers), LISTINGS_SCHEMA)
    rows = [make_payload(0, ticker, item(ticker), item("shared")) for ticker in tickers]
    payloads = table(rows, PAYLOADS_SCHEMA)
    collect_pending(listings, payloads, SEARCH_PLAN, store, n_commits=2, stop_after=1)
    assert_rows_equal(store.ledger().select("ticker"), zip(tickers[:2]))
    assert_rows_equal(store.read().select("title"), zip([*tickers[:2], "shared"]))

    late_payloads = table([make_payload(1, "DD", item("not parsed"))], PAYLOADS_SCHEMA)
    added = collect_pending(
        listings, payloads.union(late_payloads), SEARCH_PLAN, store, n_commits=1
    )
    assert_rows_equal(added.select("title"), zip(tickers[2:]))


def test_resume_reads_existing_ledger_entries_once(table, listings, store, monkeypatch):
    rows = [
        make_payload(i, t, item(str(t)))
        for i, t in enumerate(["ZZ", "AA", "BB", "CC", None])
    ]
    payloads = table(rows * 2, PAYLOADS_SCHEMA)
    store.record(payloads.filter("ticker = 'ZZ' OR ticker IS NULL"))
    existing_entries = store.ledger().select(*REQUEST_KEY).collect()
    entries_read = []

    def spy_pending_requests(requests, ledger):
        entries_read.extend(ledger.select(*REQUEST_KEY).collect())
        return pending_requests(requests, ledger)

    monkeypatch.setattr(
        "quarterdeck.sources.headline_store.pending_requests", spy_pending_requests
    )
    collect_pending(listings, payloads, SEARCH_PLAN, store, n_commits=2)
    assert entries_read and not set(entries_read) & set(existing_entries)
    assert_rows_equal(store.read().select("title"), [("AA",), ("BB",), ("CC",)])
    expected_entries = [*map(tuple, existing_entries), *[row[1:4] for row in rows[1:4]]]
    assert_rows_equal(store.ledger().select(*REQUEST_KEY), expected_entries)


def test_record_skips_requests_added_since_ledger_check(table, store):
    payloads = table(
        [make_payload(i, t) for i, t in enumerate(["ZZ", "AA", "BB"])], PAYLOADS_SCHEMA
    )
    store.record(payloads.filter("ticker = 'ZZ'"))
    checked_files = store.ledger().inputFiles()
    store.record(payloads.filter("ticker = 'AA'"), checked_files)
    store.record(payloads.filter("ticker != 'ZZ'"), checked_files)
    assert_rows_equal(store.ledger().select("ticker"), [("ZZ",), ("AA",), ("BB",)])


def test_resume_after_interrupted_collect_afresh_loses_no_data(
    table, listings, store, monkeypatch
):
    payloads = table(
        [make_payload(1, "AA", item("a")), make_payload(2, "ZZ", item("z"))],
        PAYLOADS_SCHEMA,
    )
    collect_afresh(listings, payloads, SEARCH_PLAN, store)
    assert store.index().keys().count() == 2
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HeadlineStore, "record", Mock(side_effect=InterruptedError))
        collect_afresh(listings, payloads, replace(SEARCH_PLAN, ticker_limit=1), store)
    collect_pending(listings, payloads, SEARCH_PLAN, store, n_commits=1)
    assert_rows_equal(store.read().select("title"), [("a",), ("z",)])


def test_per_ticker_store_deduplicates_within_ticker_and_parses_files_once(
    spark, table, tmp_path
):
    store = HeadlineStore(spark, str(tmp_path), per_ticker=True)
    listings = table([(1, "AA"), (2, "BB")], LISTINGS_SCHEMA)
    seed_path = tmp_path / "headlines/seed.csv"
    seed_path.parent.mkdir()
    seed_path.write_text("ticker,date,title,url\n aa,,shared,https://a.example/1\n")
    store.index()
    # Corrupt the header without changing its length, so re-parsing the file would fail.
    seed_path.write_text(seed_path.read_text().replace("title", "wrong"))
    payloads = table(
        [make_payload(0, t, item("shared")) for t in ("AA", "BB")], PAYLOADS_SCHEMA
    )
    assert_rows_equal(
        collect_new(listings, payloads, SEARCH_PLAN, store).select("ticker"), [("BB",)]
    )


def test_item_reports_match_reference_parser(spark, small_data):
    payloads = by_hand.read_raw_rows(small_data, "feed_payloads")
    items = [
        feed_item for payload in payloads for feed_item in by_hand.feed_items(payload)
    ]
    columns = "payload_id item_pos ticker title link ts"
    assert_rows_equal(
        reports.feed_items(spark, small_data), by_hand.select_columns(items, columns)
    )
    link_counts = Counter(by_hand.select_columns(items, "link url"))
    assert_rows_equal(
        reports.unwrap_feed_links(spark, small_data),
        [(*k, n) for k, n in link_counts.items()],
    )


def test_collection_reports_match_reference(spark, small_data):
    items = by_hand.window_items(by_hand.read_planned_payloads(small_data))
    columns = "payload_id item_pos ticker window_start title url ts"
    assert_rows_equal(
        reports.window_items(spark, small_data), by_hand.select_columns(items, columns)
    )
    stories = by_hand.select_columns(
        by_hand.deduplicate_stories(items), "title url ticker ts"
    )
    assert_rows_equal(reports.collect_headlines(spark, small_data), stories)

    by_ticker = groupby(items, key=lambda feed_item: feed_item["ticker"])
    ticker_stories = [
        story for _, group in by_ticker for story in by_hand.deduplicate_stories(group)
    ]
    per_ticker = reports.collect_headlines_per_ticker(spark, small_data)
    assert_rows_equal(
        per_ticker, by_hand.select_columns(ticker_stories, "ticker title url ts")
    )
    assert len(ticker_stories) > len(stories)

    counts = Counter()
    for story in by_hand.deduplicate_stories(
        items, by_hand.read_raw_rows(small_data, "headlines")
    ):
        periods = {
            "window": str(story["window_start"]),
            "year": str(story["ts"].year),
            "ticker": "",
        }
        counts.update(
            [("total", "", ""), *[(g, story["ticker"], p) for g, p in periods.items()]]
        )
    assert_rows_equal(
        reports.ingest_counts(spark, small_data), [(*k, n) for k, n in counts.items()]
    )


def test_failed_requests_match_reference(spark, small_data):
    attempts_by_request = defaultdict(list)
    for payload in by_hand.read_planned_payloads(small_data):
        attempts_by_request[tuple(payload[name] for name in REQUEST_KEY)].append(
            payload
        )
    expected = [
        (*request, len(attempts), attempts[-1]["http_status"])
        for request, attempts in attempts_by_request.items()
        if not any(map(by_hand.document_of, attempts))
    ]
    assert_rows_equal(reports.failed_requests(spark, small_data), expected)


def test_ingest_counts_total_is_zero_for_empty_input(table):
    stories = table([], "ticker string, window_start date, ts timestamp")
    assert_rows_equal(feeds.ingest_counts(stories), [("total", "", "", 0)])
