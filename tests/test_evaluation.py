"""Tests for ranking metrics, portfolios and classification reports on hand-computed cases."""

import math
import random

import pytest

from quarterdeck.operators import classes, forecasts, portfolio
from quarterdeck.operators.scoring import select_picks
from tests.comparing import assert_rows_equal
from tests.panels import quarter_ends

Q1, Q2, Q3 = quarter_ends(2021, 3)
SCORED_SCHEMA = "model string, score double, y_outperf int"
OUTCOMES_SCHEMA = (
    "ticker string, quarter date, score double, next_excess_ret double, y_outperf int"
)
FORECASTS_SCHEMA = (
    "forecast_id long, run_tag string, news_source string, model_name string, ticker string, "
    "quarter_end date, score double, class_probs array<struct<class_name: string, prob: double>>"
)


def test_cumulative_returns_keep_compounding_after_total_loss(table):
    rows = [
        ("A", q, 0.5, excess_ret, 0)
        for q, excess_ret in ((Q1, 0.1), (Q2, -1.5), (Q3, 0.2))
    ]
    returns = portfolio.portfolio_returns(table(rows, OUTCOMES_SCHEMA))
    expected = [(Q1, 0.1, 0.0), (Q2, -1.55, 0.0), (Q3, -1.66, 0.0)]
    assert_rows_equal(
        returns.select("quarter", "cum_long_only", "cum_long_short"), expected
    )


def test_score_ties_are_broken_by_ticker_then_quarter(table):
    scored = table(
        [("B", Q1, 0.5, 0.3, 1), ("A", Q2, 0.5, 0.2, 1), ("A", Q1, 0.5, -0.2, 0)],
        OUTCOMES_SCHEMA,
    )
    assert_rows_equal(portfolio.precision_at_k(scored, k=1), [(1, 0.0, -0.2)])
    assert_rows_equal(portfolio.precision_at_k(scored), [(3, 2 / 3, 0.1)])
    sides = portfolio.select_long_short(scored, k=1).select("ticker", "side").distinct()
    assert_rows_equal(sides, [("A", "long"), ("A", "short")])


def test_min_probability_applies_only_to_longs(table):
    rows = [("A", Q1, 0.9), ("C", Q1, 0.1), ("B", Q1, 0.1 + 1e-15)]
    picks = select_picks(
        table(rows, "ticker string, quarter date, p_outperf double"), 2, 0.5
    )
    expected = [("long", 1, "A"), ("short", 1, "B"), ("short", 2, "C")]
    assert_rows_equal(picks.select("side", "pick_rank", "ticker"), expected)


def test_outcomes_use_only_latest_forecast(table):
    tied_probs = [
        ("Neutral", 0.9),
        ("Neutral", 0.3),
        ("Excess Return", 0.3),
        ("Neutral", math.nan),
    ]
    submissions = [
        ("A", 0.1, [("Excess Loss", 1.0)]),
        ("A", 1.7, [*tied_probs, ("neutral", 1.0)]),
    ]
    submissions += [
        ("B", 0.4, [("Neutral", 1.0)]),
        ("B", math.nan, [("Unknown", 1.0)]),
        ("a", 0.5, None),
    ]
    rows = [
        (i, "r", "s", "m", ticker, Q1, *values)
        for i, (ticker, *values) in enumerate(submissions)
    ]
    ground_truth = table(
        [(ticker, Q1, "test", 0.1, 1, "Neutral") for ticker in "AB"],
        "ticker string, quarter date, split string, next_excess_ret double, y_outperf int, "
        "target_class string",
    )
    binary = forecasts.forecast_outcomes(table(rows, FORECASTS_SCHEMA), ground_truth)
    assert_rows_equal(binary.select("ticker", "score"), [("A", 1.7)])
    five_class = forecasts.five_class_outcomes(
        table(rows, FORECASTS_SCHEMA), ground_truth
    )
    assert_rows_equal(
        five_class.select("ticker", "pred_class", "p_outperf"),
        [("A", "Excess Return", 0.3)],
    )


def test_confusion_matrix_and_classification_report(table):
    pairs = [("a", "a"), ("a", "a"), ("a", "c"), ("b", "a")]
    outcomes = table(pairs, "target_class string, pred_class string")
    matrix = classes.confusion_matrix(outcomes, "abc")
    indexed_classes = list(enumerate("abc", 1))
    assert_rows_equal(
        matrix,
        [
            (t, p, i, j, pairs.count((t, p)))
            for i, t in indexed_classes
            for j, p in indexed_classes
        ],
    )
    metrics = {"a": (2 / 3, 3), "b": (0.0, 1), "c": (0.0, 0)}
    metrics |= {"macro avg": (2 / 9, 4), "weighted avg": (0.5, 4)}
    expected = [
        (name, *[ratio] * 3, support, 0.5) for name, (ratio, support) in metrics.items()
    ]
    assert_rows_equal(classes.classification_report(outcomes), expected)


def test_turnover_applies_transaction_cost_to_traded_weight(table):
    rows = [
        ("A", Q1, 0.9, 0.2, 1),
        ("B", Q1, 0.8, 0.0, 0),
        ("C", Q1, 0.1, -0.4, 0),
        ("A", Q2, 0.9, 0.1, 1),
        ("B", Q2, 0.1, -0.1, 0),
        ("C", Q2, 0.8, 0.3, 1),
        ("D", Q3, 0.5, 0.1, 1),
    ]
    turnover = portfolio.portfolio_turnover(
        table(rows, OUTCOMES_SCHEMA), k=2, cost=0.01
    )
    turnover = turnover.orderBy("side", "quarter").collect()
    changes = [(row.n_entered, row.n_left, row.traded) for row in turnover]
    assert changes == [(2, 0, 1), (1, 1, 1), (1, 2, 2), (2, 0, 1), (0, 0, 0), (1, 2, 2)]
    assert [row.net_return for row in turnover] == pytest.approx(
        [0.09, 0.19, 0.08, 0.19, -0.1, -0.12]
    )
    assert turnover[2].cum_net_return == pytest.approx(1.09 * 1.19 * 1.08 - 1)
    assert portfolio.portfolio_turnover(table([], OUTCOMES_SCHEMA)).isEmpty()
