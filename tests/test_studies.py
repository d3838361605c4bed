"""Tests that studies recover a synthetic signal and that their reports match their results."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from quarterdeck.operators.targets import RETURN_CLASSES, select_labelled_rows
from quarterdeck.plans.walk_forward import build_portfolio, walk_forward_scores
from quarterdeck.queries.inputs import load_facts_and_prices
from quarterdeck.sources.tables import read_table
from tests import by_hand
from tests.comparing import assert_rows_equal
from tests.panels import FEATURES, quarter_ends


def list_committed_reports(output_dir: Path) -> set[str]:
    return {marker.parent.name for marker in output_dir.glob("*/_SUCCESS")}


def test_walk_forward_trains_without_lookahead_bias(panel):
    q1, q2 = quarter_ends(2021, 2)
    panel_with_gap = panel.filter((F.col("ticker") != "S00") | (F.col("quarter") != q1))
    rows = walk_forward_scores(
        panel_with_gap, features=FEATURES, params={"n_trees": 3}
    ).collect()
    assert {(row.quarter, row.n_train) for row in rows} == {(q1, 399), (q2, 449)}
    assert by_hand.auc((row.p_outperf, row.y_outperf) for row in rows) > 0.85
    sorted_rows = sorted(
        rows, key=lambda row: (row.quarter, -row.p_outperf, row.ticker)
    )
    assert [row.score_rank for row in sorted_rows] == [*range(1, 50), *range(1, 51)]


def test_walk_forward_raises_without_training_history(panel):
    first_quarter_df = panel.filter("quarter = DATE'2019-03-31'")
    with pytest.raises(ValueError, match="no labelled rows"):
        walk_forward_scores(first_quarter_df, date(2018, 12, 31), FEATURES)


def test_walk_forward_portfolio_matches_hand_computed_values(table):
    q1, q2 = quarter_ends(2021, 2)
    rows = [("B", q1, 5, 0.9, 0.5), ("A", q1, 5, 0.5, 0.1), ("C", q1, 5, 0.5, -0.3)]
    scores = table(
        [*rows, ("A", q2, 8, 0.1, -1.5)],
        "ticker string, quarter date, n_train long, p_outperf double, next_excess_ret double",
    )
    expected = [
        (q1, 5, 3, ["B", "A"], ["A", "C"], 0.3, -0.1, 0.4, 0.3, 0.4),
        (q2, 8, 1, ["A"], ["A"], -1.5, -1.5, 0.0, -1.65, 0.4),
    ]
    assert_rows_equal(build_portfolio(scores, k=2), expected)
