"""Tests for the scoring-to-publishing pipeline, checked against brute-force Shapley values."""

import json
from datetime import date

import pytest

from quarterdeck.operators.reasons import explode_contributions
from quarterdeck.plans.publishing import train_and_publish
from quarterdeck.queries import dashboard, inputs, publishing, sql
from quarterdeck.runtime import map_concurrently
from quarterdeck.sources.csv_files import read_csv
from quarterdeck.sources.published import Publication, RunSettings
from quarterdeck.sources.tables import read_table
from tests import by_hand
from tests.comparing import assert_rows_equal, connect_duckdb, is_close, to_records

REPORTS = (
    publishing.tree_attributions,
    publishing.family_contributions,
    publishing.top_reasons,
    publishing.publish_picks_document,
    publishing.run_metadata,
    dashboard.dashboard_pick_cards,
    dashboard.answer_chat_questions,
    dashboard.publication_to_answers,
)


@pytest.fixture(scope="module")
def results(spark, small_data):
    tables = map_concurrently(
        spark, lambda report: report(spark, small_data).toArrow(), REPORTS
    )
    return {report.__name__: result for report, result in zip(REPORTS, tables)}


@pytest.fixture(scope="module")
def select(small_data):
    with connect_duckdb(small_data) as connection:
        yield lambda query: to_records(
            connection.sql(sql.build_standalone_query(query)).to_arrow_table()
        )


@pytest.fixture(scope="module")
def attributions(select):
    trees = select("FROM saved_trees")
    matrix = select("FROM scoring_matrix")
    return {
        row["ticker"]: by_hand.shapley_values(trees, row["features"]) for row in matrix
    }


@pytest.fixture(scope="module")
def families(attributions):
    return {
        ticker: by_hand.top_metric_families(values)
        for ticker, values in attributions.items()
    }


@pytest.fixture(scope="module")
def reasons(families):
    wording = {**inputs.WORDING.labels, **inputs.WORDING.phrases}
    return {
        t: [wording.get(metric, metric) for metric, _ in top[:3]]
        for t, top in families.items()
    }


@pytest.fixture(scope="module")
def digests(select):
    return {
        row["ticker"]: row
        for row in select("FROM headline_digest WHERE labeller = 'alder'")
    }


def test_tree_attributions_match_shapley_values(results, select, attributions):
    base_value = sum(
        t["weight"] * by_hand.tree_expected_value(t["nodes"], {}, set())
        for t in select("FROM saved_trees")
    )
    expected = [
        (t, *pair, base_value)
        for t, values in attributions.items()
        for pair in values.items()
    ]
    assert_rows_equal(results["tree_attributions"].drop_columns("quarter"), expected)


def test_family_contributions(results, families):
    expected = [
        (t, rank, *pair)
        for t, top in families.items()
        for rank, pair in enumerate(top, 1)
    ]
    assert_rows_equal(results["family_contributions"], expected)


def test_top_reasons(results, select, families, reasons):
    picked_tickers = {row["ticker"] for row in select("FROM select_picks")}
    expected = [
        (t, i + 1, families[t][i][0], reasons[t][i])
        for t in picked_tickers
        for i in range(3)
    ]
    assert_rows_equal(results["top_reasons"], expected)


def test_picks_document_round_trip(results, select, families):
    expected = [
        (
            side,
            pick_rank,
            rank,
            quarter,
            ticker,
            by_hand.normalize_ticker(ticker),
            prob,
            *family,
        )
        for side, pick_rank, ticker, quarter, prob in map(
            dict.values, select("FROM select_picks")
        )
        for rank, family in enumerate(families[ticker], 1)
    ]
    assert_rows_equal(results["publish_picks_document"], expected)


def test_run_metadata(results, select):
    history = select("FROM history_rows JOIN tree_margins USING (ticker, quarter)")
    scored = select("FROM score_saved_trees")
    train_auc = by_hand.auc(by_hand.select_columns(history, "margin y_outperf"))
    expected = (scored[0]["quarter"], train_auc, len(history), len(scored), 63, "alder")
    assert_rows_equal(results["run_metadata"].drop_columns("generated_at"), [expected])


def test_dashboard_pick_cards(results, select, reasons, digests):
    companies = dict(
        by_hand.select_columns(select("FROM load_symbols"), "ticker company")
    )
    latest_bars = {
        row["ticker"]: row for row in select("FROM price_history ORDER BY bar_no")
    }
    expected = []
    for side, rank, ticker, _, prob in map(dict.values, select("FROM select_picks")):
        main_reason, *other_reasons = reasons[ticker]
        bar, digest = latest_bars.get(ticker, {}), digests.get(
            by_hand.normalize_ticker(ticker), {}
        )
        sentiment_counts = [
            digest.get(name) for name in ("n_positive", "n_negative", "n_neutral")
        ]
        text_fields = (companies.get(ticker, ""), main_reason, ", ".join(other_reasons))
        expected.append(
            (
                side,
                rank,
                ticker,
                prob,
                *text_fields,
                bar.get("close"),
                bar.get("bar_no", 0),
                *sentiment_counts,
            )
        )
    assert_rows_equal(results["dashboard_pick_cards"], expected)


def test_answer_chat_questions(results, select, reasons, digests):
    picks = {
        by_hand.normalize_ticker(p["ticker"]): p
        for p in select("FROM select_picks ORDER BY side DESC")
    }
    mentions = dict(
        by_hand.select_columns(select("FROM ticker_mentions"), "message_id ticker")
    )
    expected = []
    for message_id in {
        m["message_id"] for m in select("FROM chat_messages") if by_hand.trim(m["body"])
    }:
        ticker = mentions.get(message_id)
        if ticker in picks:
            answer = (picks[ticker]["side"], reasons[picks[ticker]["ticker"]][0])
        else:
            answer = (
                (
                    "neutral"
                    if ticker
                    else "no_ticker" if message_id in mentions else "help"
                ),
                None,
            )
        news = map(
            digests.get(ticker, {}).get,
            "n_positive n_negative n_neutral newest_title".split(),
        )
        expected.append((message_id, ticker, *answer, *news))
    assert_rows_equal(results["answer_chat_questions"], expected)


def test_publication_to_answers(results, select, reasons, digests):
    summaries = {
        row["message_id"]: row for row in to_records(results["answer_chat_questions"])
    }
    picks = set(
        by_hand.select_columns(select("FROM select_picks"), "side ticker pick_rank")
    )
    answers = to_records(results["publication_to_answers"])
    common_cols = "message_id ticker verdict n_positive n_negative n_neutral"
    assert sorted(by_hand.select_columns(answers, common_cols)) == sorted(
        by_hand.select_columns(summaries.values(), common_cols)
    )
    for row in answers:
        pick = row["verdict"], row["published_ticker"], row["pick_rank"]
        assert (
            pick in picks
            if row["verdict"] in ("long", "short")
            else pick[1:] == (None, None)
        )
        assert row["reasons"] == reasons.get(row["published_ticker"])
        digest = digests.get(row["ticker"], {})
        digest_headlines = [
            (digest.get(f"{n}_title"), digest.get(f"{n}_ts"))
            for n in ("newest", "second")
        ]
        latest_headlines = by_hand.select_columns(row["newest"] or [], "title day")
        assert latest_headlines == [
            (title, ts.date()) for title, ts in digest_headlines if ts
        ]
        expected_substrings = [
            pick[1] or row["ticker"] or "",
            *(row["reasons"] or []),
            *dict(latest_headlines),
        ]
        assert row["answer"] and all(
            part in row["answer"] for part in expected_substrings
        )


def test_pick_cards_require_only_published_picks(spark, tmp_path):
    (tmp_path / "published").mkdir()
    (tmp_path / "published/picks.json").write_text(
        '{"longs": [{"ticker": "AA", "prob": 0.5}]}'
    )
    expected = ("long", 1, "AA", 0.5, "", None, None, None, 0, None, None, None)
    assert_rows_equal(dashboard.dashboard_pick_cards(spark, str(tmp_path)), [expected])
    with pytest.raises(FileNotFoundError, match="no picks"):
        Publication(spark, str(tmp_path)).read_picks()


def test_pick_cards_are_scored_without_symbols_or_headlines(spark, tiny_data, tmp_path):
    for name in ("filing_facts", "price_bars", "saved_trees"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{tiny_data}/{name}.parquet")
    cards = dashboard.dashboard_pick_cards(spark, str(tmp_path)).collect()
    assert cards and all(card.main_reason and card.n_positive is None for card in cards)


def test_write_picks_preserves_empty_lists(spark, table, tmp_path):
    picks = table(
        [("short", 1, "a/b", 0.25, []), ("long", 1, "OLD", 0.9, [])],
        "side string, pick_rank int, ticker string, prob double, "
        "contrib array<struct<metric: string, percent: double>>",
    )
    publisher = Publication(spark, str(tmp_path))
    quarter = date(2022, 9, 30)
    for picks_df in (picks, picks.filter("side = 'short'")):
        publisher.write_picks(picks_df, quarter, RunSettings("test", {"depth": 3}))
    document = json.loads((tmp_path / "picks.json").read_text())
    assert document["longs"] == [] and document["shorts"][0]["contrib"] == []
    contributions = explode_contributions(publisher.read_picks(), keep_empty=True)
    assert_rows_equal(
        contributions, [("short", 1, quarter, "a/b", "A.B", 0.25, 0, None, None)]
    )


def test_rerun_overwrites_all_four_outputs_consistently(spark, tiny_data, tmp_path):
    headlines = read_table(spark, tiny_data, "labelled_headlines")
    raw_inputs = (*inputs.load_facts_and_prices(spark, tiny_data), headlines)
    train_and_publish(
        *raw_inputs, str(tmp_path), quarter=date(2021, 12, 31), params={"n_trees": 1}
    )
    scored = train_and_publish(
        *raw_inputs, str(tmp_path), top_k=2, labeller="birch", params={"n_trees": 3}
    )
    rows = sorted(scored.collect(), key=lambda row: (-row.p_outperf, row.ticker))
    assert [row.long_rank for row in rows] == [1, 2] + [None] * (len(rows) - 2)
    assert all(
        0 < sum(contribution.percent for contribution in row.contrib) < 100 + 1e-9
        for row in rows
    )

    picks, metadata = (
        json.loads((tmp_path / name).read_text()) for name in ("picks.json", "run.json")
    )
    assert by_hand.select_columns(
        picks["longs"], "ticker prob"
    ) == by_hand.select_columns(rows[:2], "ticker p_outperf")
    assert (metadata["n_score"], metadata["sentiment_source"]) == (len(rows), "birch")
    assert metadata["train_auc"] == rows[0].train_auc > 0.6
    predictions = read_csv(spark, f"{tmp_path}/predictions")
    assert (predictions.count(), len(predictions.columns)) == (len(rows), 80)
    importances = [
        float(row.importance)
        for row in read_csv(spark, f"{tmp_path}/importances").collect()
    ]
    assert importances == sorted(importances, reverse=True) and is_close(
        [len(importances), sum(importances)], [63, 1]
    )
