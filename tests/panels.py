"""Synthetic panel data in which one feature predicts the next quarter's return."""

from datetime import date, timedelta

import numpy as np

FEATURES = ("signal", "noise", "constant")
SCHEMA = (
    "ticker string, quarter date, signal double, noise double, constant double, "
    "next_excess_ret double, y_outperf int"
)


def quarter_ends(first_year: int, count: int) -> list[date]:
    starts = [
        date(first_year + n // 4, 3 * (n % 4) + 1, 1) for n in range(1, count + 1)
    ]
    return [start - timedelta(days=1) for start in starts]


def make_synthetic_panel_rows(n_stocks: int = 50) -> list[tuple]:
    """Generate eight training and two test quarters, with nulls and outliers in ``noise``."""
    rng, rows = np.random.default_rng(5), []
    for quarter in quarter_ends(2019, 10):
        for stock_id in range(n_stocks):
            signal = rng.normal()
            noise = None if rng.random() < 0.2 else rng.standard_cauchy()
            excess_return = 0.1 * signal + 0.05 * rng.normal()
            rows.append(
                (
                    f"S{stock_id:02}",
                    quarter,
                    signal,
                    noise,
                    1.0,
                    excess_return,
                    int(excess_return > 0),
                )
            )
    return rows
