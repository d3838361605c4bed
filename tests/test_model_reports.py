"""Tests for the full-size gradient-boosted tree reports, trained on over 5,000 rows."""

import math

import pytest

from quarterdeck.queries import publishing


def test_published_model_fits_training_data(spark, medium_data):
    predictions = publishing.train_and_publish(spark, medium_data).collect()
    rows = sorted(predictions, key=lambda row: (row.p_outperf, row.ticker))
    assert rows[0].train_auc > 0.6
    assert [row.short_rank for row in rows[:21]] == [*range(1, 21), None]
