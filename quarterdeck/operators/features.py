"""Panel feature names, model feature sets and the mapping from features to base metrics."""

from __future__ import annotations

import re
from collections.abc import Sequence

# The 18 base metrics, grouped by data source.
FUNDAMENTAL_METRICS = ("PB", "PE", "BookValue", "CapEx", "TotalLiabilities")
RETURN_METRICS = ("RelativeReturn", "ret_vol_q")
VOLUME_METRICS = (
    "sum_volume",
    "avg_volume",
    "vol_vol_q",
    "dollar_vol_mean",
    "dollar_vol_sum",
    "Turnover",
)
NEWS_METRICS = ("NewsCount", "NewsPosMinusNeg", "NewsPos", "NewsNeg", "NewsNeu")
BASE_METRICS = FUNDAMENTAL_METRICS + RETURN_METRICS + VOLUME_METRICS + NEWS_METRICS

# Metrics with percent-change features, and the subset that also has log-transformed features.
CHANGE_METRICS = tuple(
    m for m in BASE_METRICS if m not in {"NewsPos", "NewsNeg", "NewsNeu"}
)
LOG_TRANSFORM_METRICS = tuple(
    m
    for m in CHANGE_METRICS
    if m not in {"RelativeReturn", "ret_vol_q", "vol_vol_q", "NewsPosMinusNeg"}
)

# Lag offsets, in panel rows, for the momentum features and the QoQ and YoY changes.
MOMENTUM_LAGS = (1, 2, 3, 4)
CHANGE_LAGS = {"qoq": 1, "yoy": 4}


def _derive_feature_names(metrics: Sequence[str]) -> tuple[str, ...]:
    """Return the metric names followed by the momentum, percent-change and log feature names."""
    return (
        *metrics,
        *(f"RelativeReturn_lag{lag}" for lag in MOMENTUM_LAGS),
        *(
            f"{m}_pctchg_{period}"
            for period in CHANGE_LAGS
            for m in metrics
            if m in CHANGE_METRICS
        ),
        *(f"log1p_{m}" for m in metrics if m in LOG_TRANSFORM_METRICS),
    )


ALL_FEATURES = _derive_feature_names(BASE_METRICS)
FEATURE_SETS = {
    "core6": (*FUNDAMENTAL_METRICS, "RelativeReturn"),
    "trend29": tuple(
        name
        for name in _derive_feature_names(FUNDAMENTAL_METRICS + RETURN_METRICS)
        if name != "ret_vol_q_pctchg_yoy"
    ),
    "volume53": _derive_feature_names(
        FUNDAMENTAL_METRICS + RETURN_METRICS + VOLUME_METRICS
    ),
    "full63": ALL_FEATURES,
}

_DERIVED_FEATURE_PATTERN = re.compile(
    r"(?:log1p_)?(.*?)(?:_lag\d+)?(?:_pctchg_(?:qoq|yoy))?"
)


def get_base_metric(feature: str) -> str:
    """Return the base metric that a feature is derived from."""
    return _DERIVED_FEATURE_PATTERN.fullmatch(feature).group(1)
