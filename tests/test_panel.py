"""Tests for building the panel from filings, prices and news, and for feature preprocessing."""

import math
import random
from datetime import date
from statistics import stdev

import pytest
from pyspark.sql import functions as F

from quarterdeck.operators import prices
from quarterdeck.operators.features import (
    ALL_FEATURES,
    BASE_METRICS,
    FEATURE_SETS,
    get_base_metric,
)
from quarterdeck.operators.preparation import FeatureScaler, fit_feature_stats
from quarterdeck.operators.scoring import ScoringQuarter
from quarterdeck.operators.targets import RETURN_CLASSES, with_return_class, with_split
from quarterdeck.plans.panel import build_fundamentals, build_news_counts, build_panel
from quarterdeck.runtime import materialize
from quarterdeck.sources.loaders import load_prices
from quarterdeck.streaming.landing import LANDING_SCHEMAS
from tests.comparing import assert_rows_equal, is_close, to_records
from tests.panels import quarter_ends

Q1, Q2, Q3, Q4 = quarter_ends(2020, 4)
SHARES_MEASURE = "Common Stock, Shares, Outstanding"
INCOME_MEASURE = "Net Income (Loss) Attributable to Parent"


@pytest.fixture
def facts(table):
    def build_facts(*rows):
        numbered_rows = [
            (i, t, label, v, None, *dates)
            for i, (t, label, v, *dates) in enumerate(rows)
        ]
        return table(numbered_rows, LANDING_SCHEMAS["filing_facts"])

    return build_facts


@pytest.fixture
def bars(table):
    return lambda *rows: table(
        [(i, *r) for i, r in enumerate(rows)], LANDING_SCHEMAS["price_bars"]
    )


def test_feature_set_sizes_and_base_metrics():
    assert [len(set(features)) for features in FEATURE_SETS.values()] == [6, 29, 53, 63]
    assert {get_base_metric(name) for name in ALL_FEATURES} == set(BASE_METRICS)


def test_build_fundamentals_resolves_restatements(facts):
    raw_facts = facts(
        ("LATER", "Assets", "110", "2020-03-31", "2020-08-01"),
        ("LATER", "Assets", "100", "2020-03-31", "2020-05-01"),
        ("UNDATED", "Assets", "90", "2020-03-31", None),
        ("UNDATED", "Assets", "110", "2020-03-31", "2020-08-01"),
        ("ERASED", "Assets", "100", "2020-03-31", "2020-05-01"),
        ("ERASED", "Assets", "N/A", "2020-03-31", "2020-05-01"),
        ("TWO ENDS", "Assets", "7", "2020-03-31", "2020-05-01"),
        ("TWO ENDS", "Assets", "5", "2020-01-31", "2020-09-01"),
        ("NEAR MISS", "assets", "5", "2020-03-31", "2020-05-01"),
    )
    expected = [("LATER", 110.0), ("UNDATED", 90.0), ("TWO ENDS", 7.0)]
    assert_rows_equal(
        build_fundamentals(raw_facts).select("ticker", "assets"), expected
    )


def test_volatility_includes_return_across_quarter_boundary(bars):
    closes = {
        "01-02": "10",
        "01-03": "11",
        "07-01": "22",
        "07-02": "33",
        "10-01": "0",
        "10-02": "4",
    }
    raw_prices = bars(
        *[("A", f"2020-{day}", close, None) for day, close in closes.items()]
    )
    quarterly = prices.quarterly_bars(load_prices(raw_prices))
    expected = [(Q1, 0.1, None), (Q3, 0.5, stdev([1, 0.5])), (Q4, None, None)]
    assert_rows_equal(quarterly.select("quarter", "q_ret", "ret_vol_q"), expected)
    volumes = quarterly.select(
        "sum_volume", "avg_volume", "vol_vol_q", "dollar_vol_sum"
    ).distinct()
    assert_rows_equal(volumes, [(0.0, None, None, 0.0)])


def test_quarterly_bars_are_exact_for_skewed_ticker(bars, as_if_large):
    rng = random.Random(3)
    closes = [rng.randrange(5, 50) for _ in range(300)]
    days = ["2020-03-30"] * 100 + ["2020-04-01"] * 200
    raw_prices = bars(
        *[("A", day, str(close), "0.1") for day, close in zip(days, closes)]
    )
    returns = [close / prev_close - 1 for prev_close, close in zip(closes, closes[1:])]
    quarterly = (
        prices.quarterly_bars(load_prices(raw_prices)).orderBy("quarter").collect()
    )
    assert is_close(
        [row.ret_vol_q for row in quarterly], [stdev(returns[:99]), stdev(returns[99:])]
    )
    assert [row.last_close for row in quarterly] == [closes[99], closes[-1]]
    assert [row.vol_vol_q for row in quarterly] == [0.0, 0.0]


def test_panel_has_one_row_per_ticker_quarter_with_filings(table, facts, bars):
    measures = {
        "Assets": "30",
        "Liabilities": "50",
        INCOME_MEASURE: "-5",
        SHARES_MEASURE: "10",
    }
    raw_facts = facts(
        *[
            ("a", label, value, "2020-03-31", "2020-05-01")
            for label, value in measures.items()
        ],
        ("A", "Assets", "40", "2020-09-30", "2020-11-01"),
        ("A", "Liabilities", "50", "2020-09-30", "2020-11-01"),
    )
    raw_prices = bars(
        (" A", "2020-01-02", "10", "3"),
        ("A", "2020-01-03", "11", "2"),
        ("B", "2020-01-02", "10", "1"),
        ("B", "2020-01-03", "13", "1"),
        ("A", "2020-05-01", "12", "1"),
        ("A", "2020-07-01", "12", "1"),
    )
    headline = (1, "x", "A", "2020-02-02", None, None, "Negative")
    news = build_news_counts(
        table([headline], LANDING_SCHEMAS["labelled_headlines"]), "x"
    )
    q1_row, q3_row = to_records(
        build_panel(raw_facts, raw_prices, news).orderBy("quarter")
    )

    expected_q1 = {
        "PB": -5.5,
        "PE": None,
        "CapEx": 0.0,
        "RelativeReturn": -0.1,
        "Turnover": 0.5,
    }
    expected_q1 |= {
        "NewsPosMinusNeg": -1.0,
        "log1p_PB": None,
        "next_excess_ret": 0.0,
        "y_outperf": 0,
    }
    expected_q3 = {
        "quarter": Q3,
        "RelativeReturn_lag1": -0.1,
        "BookValue_pctchg_qoq": -0.5,
    }
    expected_q3 |= {"CapEx_pctchg_qoq": None, "log1p_TotalLiabilities": math.log(51)}
    expected_q3 |= {"PB": None, "NewsCount": None, "y_outperf": None}
    for row, expected in ((q1_row, expected_q1), (q3_row, expected_q3)):
        assert is_close({name: row[name] for name in expected}, expected)


def test_empty_panel_yields_empty_scoring_matrix(facts, bars):
    assert_rows_equal(
        ScoringQuarter.of(materialize(build_panel(facts(), bars()))).matrix(), []
    )


def test_train_test_split_allows_gap(table):
    df = table([(Q1, 1), (Q2, 0), (Q3, 0), (Q4, None)], "quarter date, y_outperf int")
    splits = with_split(df, Q1, date(2020, 7, 1)).drop("y_outperf")
    assert_rows_equal(splits, [(Q1, "train"), (Q2, None), (Q3, "test"), (Q4, None)])


def test_return_on_bin_edge_gets_lower_class(table):
    rows = [("train", float(n)) for n in range(11)] + [
        ("test", r) for r in (2.0, 2.1, 6.0, 8.0, 9.0)
    ]
    labelled = table(rows, "split string, next_excess_ret double")
    classified = with_return_class(labelled).filter("split = 'test'")
    expected = zip((2.0, 2.1, 6.0, 8.0, 9.0), RETURN_CLASSES)
    assert_rows_equal(classified.select("next_excess_ret", "target_class"), expected)
    with pytest.raises(ValueError, match="found 9"):
        with_return_class(labelled.filter("next_excess_ret > 1"))


def test_feature_stats_are_fitted_on_training_rows_only(table):
    train_rows = [(True, float(x), None) for x in (1, 2, 3, 10)]
    holdout_rows = [(False, -5.0, 7.0), (False, 100.0, None), (False, None, None)]
    panel = table(train_rows + holdout_rows, "fit boolean, x double, unseen double")
    stats, empty_stats = fit_feature_stats(
        panel, ["x", "unseen"], [F.col("fit"), F.lit(False)]
    )
    holdout_df = panel.filter("NOT fit").drop("fit")
    assert_rows_equal(
        stats.prepare(holdout_df), [(1.03, 7.0), (9.79, None), (2.5, None)]
    )
    assert_rows_equal(
        stats.winsorize(holdout_df).select("x"), [(1.03,), (9.79,), (None,)]
    )
    assert_rows_equal(
        empty_stats.prepare(holdout_df), [row[1:] for row in holdout_rows]
    )
    unclipped = stats.model_input(holdout_df, clip=False).selectExpr(
        "features[0]", "features[1]"
    )
    assert_rows_equal(unclipped, [(-5.0, 7.0), (100.0, 0.0), (2.5, 0.0)])


def test_constant_feature_is_centred_but_not_scaled(table):
    df = table(
        [([x, 0.1],) for x in (1.0, 5.0) * 21], "features array<double>"
    ).repartition(5)
    scaler = FeatureScaler.fit(df, 2)
    assert is_close([scaler.means, scaler.scales], [[3.0, 0.1], [2.0, 1.0]])
    assert FeatureScaler.fit(df.limit(0), 2) == FeatureScaler([0.0, 0.0], [1.0, 1.0])


def test_explicit_scoring_quarter_is_compared_with_previous_row(table):
    history = [(f"H{x}", Q1, float(x), 1) for x in (1, 2, 3, 10)]
    rows = [
        *history,
        ("A", Q1, None, 0),
        ("A", Q3, 100.0, 1),
        ("B", Q3, None, 0),
        ("A", Q4, 1.0, 0),
    ]
    panel = table(rows, "ticker string, quarter date, PB double, y_outperf int")
    scoring = ScoringQuarter.of(panel, Q3, ["PB"])
    assert_rows_equal(scoring.matrix(), [("A", Q3, [9.79]), ("B", Q3, [2.5])])
    expected = [
        ("A", Q3, Q1, 100.0, 2.5, 39.0, 100.0, 39.0),
        ("B", Q3, None, 2.5, None, None, 2.5, None),
    ]
    assert_rows_equal(scoring.latest_against_prior(["PB"]), expected)
