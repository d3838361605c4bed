"""Tests that built-in reports match their SQL equivalents and have the expected query plans."""

import math
import re

import pandas as pd
import pytest
from quarterdeck.queries import sql
from quarterdeck.queries.catalogue import REPORTS
from quarterdeck.sources import loaders
from quarterdeck.sources.tables import read_table
from tests.comparing import assert_matches_sql, connect_duckdb

REPORTS_WITH_SQL = sorted(REPORTS.keys() & sql.names())
APPROX_REPORTS = [
    "headline_coverage_approx",
    "roc_auc_approx",
    "train_quantiles_approx",
]
LOADERS = {
    "filing_facts": loaders.load_facts,
    "price_bars": loaders.load_prices,
    "labelled_headlines": loaders.load_labelled_headlines,
    "listings": loaders.load_symbols,
}


@pytest.fixture(scope="module")
def select(small_data):
    with connect_duckdb(small_data) as connection:
        yield lambda query: connection.sql(sql.build_standalone_query(query)).fetchall()


def test_point_in_time_panel_matches_sql(spark, small_data):
    panel = REPORTS["point_in_time_panel"](spark, small_data)
    assert_matches_sql(panel, sql.POINT_IN_TIME_PANEL, small_data)


@pytest.mark.parametrize("name", LOADERS)
def test_loader_matches_sql(spark, small_data, name):
    loaded_df = LOADERS[name](read_table(spark, small_data, name))
    assert_matches_sql(loaded_df, sql.get_statement(LOADERS[name].__name__), small_data)


@pytest.fixture(scope="module")
def labelled_panel(select) -> pd.DataFrame:
    rows = select(
        "SELECT ticker, quarter, y_outperf, features FROM feature_panel ORDER BY ALL"
    )
    features_by_key = {row[:3]: row[3] for row in rows if row[2] is not None}
    panel = pd.DataFrame(features_by_key, dtype=float).T
    return panel.rename_axis(["ticker", "quarter", "label"])


@pytest.mark.parametrize(
    ("name", "n_shuffles", "unread_column"),
    [
        ("lexicon_scores", 0, "url"),
        ("news_quarterly", 1, "title"),
        ("latest_filings", 1, "period_start"),
        ("market_returns", 2, "volume"),
        ("request_plan", 1, "security_name"),
    ],
)
def test_plan_avoids_python_udfs_limits_shuffles_and_prunes_columns(
    spark, tiny_data, capsys, name, n_shuffles, unread_column
):
    REPORTS[name](spark, tiny_data).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert unread_column not in read_schema


def test_responses_are_parsed_once_without_python_udfs(spark, tiny_data, capsys):
    for name in ("feed_items", "window_items"):
        REPORTS[name](spark, tiny_data).explain()
        plan = capsys.readouterr().out
        assert sum("from_xml" in line for line in plan.splitlines()) == 1
        assert not re.search("Python|hashpartitioning", plan)


def test_window_group_limit_is_applied_before_shuffle(spark, tiny_data, capsys):
    REPORTS["sentiment_examples"](spark, tiny_data).explain()
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", capsys.readouterr().out
    )
