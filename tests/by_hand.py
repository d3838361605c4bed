"""Naive reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from email.utils import parsedate_to_datetime
from itertools import combinations
from urllib.parse import parse_qs, unquote, urlsplit
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests.comparing import to_records


def read_raw_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a raw table as a list of dictionaries."""
    return to_records(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def trim(text: str | None) -> str:
    return re.sub(r"\A[\s\ufeff]+|[\s\ufeff]+\Z", "", text or "")


def normalize_ticker(ticker: str) -> str:
    return re.sub("[-/]", ".", "".join(ticker.upper().split()))


def parse_timestamp(text: str) -> datetime | None:
    for parse in (datetime.fromisoformat, parsedate_to_datetime):
        try:
            ts = parse(text)
        except ValueError:
            continue
        return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts
    return None


def unwrap_redirect_url(link: str) -> str:
    try:
        parts = urlsplit(link)
    except ValueError:
        return link
    targets = (
        parse_qs(parts.query).get("url")
        if "news.feedhub.example" in parts.netloc
        else None
    )
    return (targets and trim(unquote(targets[0]))) or link


def document_of(payload: Mapping) -> minidom.Document | None:
    try:
        return (
            minidom.parseString(payload["body"] or "")
            if payload["http_status"] == 200
            else None
        )
    except ExpatError:
        return None


def feed_items(payload: Mapping) -> list[dict]:
    def get_child_text(item: minidom.Element, tag: str) -> str:
        children = [child for child in item.childNodes if child.nodeName == tag][:1]
        nodes = [node for child in children for node in child.childNodes]
        return trim(
            "".join(node.data for node in nodes if isinstance(node, minidom.Text))
        )

    document, items = document_of(payload), []
    for position, item in enumerate(
        document.getElementsByTagName("item") if document else [], 1
    ):
        title = get_child_text(item, "title")
        link = get_child_text(item, "link")
        ts = parse_timestamp(get_child_text(item, "pubDate"))
        if title and link and ts:
            fields = {
                "item_pos": position,
                "title": title,
                "link": link,
                "url": unwrap_redirect_url(link),
            }
            items.append({**payload, **fields, "ts": ts})
    return items


def read_planned_payloads(data_dir: str) -> list[dict]:
    """Read the payloads of the quarterly searches up to 20 September 2022, in collection order."""
    ticker_positions = {}
    for row in sorted(
        read_raw_rows(data_dir, "listings"), key=lambda row: row["list_pos"]
    ):
        if trim(row["symbol"])[:1] not in ("", "#"):
            ticker_positions.setdefault(trim(row["symbol"]).upper(), row["list_pos"])
    starts = [
        date(year, month, 1) for year in range(2006, 2023) for month in (1, 4, 7, 10)
    ][:-1]
    windows = set(zip(starts, [*starts[1:], date(2022, 9, 21)]))
    planned = [
        payload
        for payload in read_raw_rows(data_dir, "feed_payloads")
        if payload["ticker"] in ticker_positions
        and (payload["window_start"], payload["window_end"]) in windows
    ]
    return sorted(
        planned,
        key=lambda p: (
            ticker_positions[p["ticker"]],
            p["window_start"],
            p["payload_id"],
        ),
    )


def window_items(payloads: Iterable[Mapping]) -> list[dict]:
    items = []
    for p in payloads:
        in_window = [
            i
            for i in feed_items(p)
            if p["window_start"] <= i["ts"].date() < p["window_end"]
        ]
        items += sorted(in_window, key=lambda item: item["ts"], reverse=True)[:1000]
    return items


def deduplicate_stories(
    items: Iterable[Mapping], existing: Iterable[Mapping] = ()
) -> list[dict]:
    seen = {(trim(row["title"]), trim(row["url"])) for row in existing}
    stories = []
    for item in items:
        if (item["title"], item["url"]) not in seen:
            seen.add((item["title"], item["url"]))
            stories.append(item)
    return stories


def select_columns(rows: Iterable[Mapping], columns: str) -> list[tuple]:
    """Project each row to a tuple of the space-separated ``columns``."""
    return [tuple(row[name] for name in columns.split()) for row in rows]


def auc(pairs: Iterable[tuple[float, int]]) -> float:
    """Compute the ROC AUC of (score, label) pairs by comparing every positive to every negative."""
    pairs = list(pairs)
    positives, negatives = (
        [s for s, label in pairs if label == target] for target in (1, 0)
    )
    concordant = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant / (len(positives) * len(negatives))


def ridge_probabilities(
    train_df: pd.DataFrame, test_df: pd.DataFrame, c: float
) -> list[float]:
    """Fit an L2-regularised logistic regression and return its probabilities for ``test_df``.

    Features are winsorised, imputed and standardised using statistics from ``train_df``, whose
    index must have a ``label`` level.
    """

    def clip_and_impute(df: pd.DataFrame) -> pd.DataFrame:
        clipped = df.clip(train_df.quantile(0.01), train_df.quantile(0.99), axis=1)
        return clipped.fillna(train_df.median()).fillna(0)

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        scaled = (
            clip_and_impute(df) - clip_and_impute(train_df).mean()
        ) / clip_and_impute(train_df).std(ddof=0).replace(0, 1)
        return np.column_stack([np.ones(len(df)), scaled])

    x = build_design_matrix(train_df)
    y = train_df.index.get_level_values("label").to_numpy()
    weights = np.zeros(x.shape[1])
    penalty = np.diag(np.arange(x.shape[1]) > 0) / c
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) + penalty @ weights
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, gradient)
    return (1 / (1 + np.exp(-build_design_matrix(test_df) @ weights))).tolist()


def tree_expected_value(
    nodes: Sequence[Mapping], row: Mapping, known_features: set, node_idx: int = 0
) -> float:
    """Return a tree's expected output conditioned on the row's values for ``known_features``."""
    node = nodes[node_idx]
    if node["feature"] is None:
        return node["leaf_value"]
    children = (node["left_pos"], node["right_pos"])
    if node["feature"] in known_features:
        return tree_expected_value(
            nodes,
            row,
            known_features,
            children[row[node["feature"]] > node["threshold"]],
        )
    weighted_sum = sum(
        nodes[c]["cover"] * tree_expected_value(nodes, row, known_features, c)
        for c in children
    )
    return weighted_sum / sum(nodes[c]["cover"] for c in children)


def shapley_values(trees: Iterable[Mapping], row: Mapping) -> dict[str, float]:
    """Compute exact Shapley values by enumerating every subset of each tree's features."""
    values = dict.fromkeys(row, 0.0)
    for tree in trees:
        features = {node["feature"] for node in tree["nodes"]} - {None}
        subsets = [
            frozenset(s)
            for n in range(len(features) + 1)
            for s in combinations(features, n)
        ]
        expectations = {
            subset: tree_expected_value(tree["nodes"], row, subset)
            for subset in subsets
        }
        for subset in subsets:
            for feature in features - subset:
                denominator = len(features) * math.comb(len(features) - 1, len(subset))
                values[feature] += (
                    tree["weight"]
                    * (expectations[subset | {feature}] - expectations[subset])
                    / denominator
                )
    return values


def top_metric_families(attributions: Mapping[str, float]) -> list[tuple[str, float]]:
    totals = defaultdict(float)
    for feature, value in attributions.items():
        totals[re.sub(r"^log1p_|_pctchg_...$|_lag\d$", "", feature)] += abs(value)
    shares = [
        (family, 100 * total / sum(totals.values())) for family, total in totals.items()
    ]
    return sorted(shares, key=lambda share: (-round(share[1], 9), share[0]))[:6]
