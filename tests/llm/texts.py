"""Shared test helpers: synthetic text, edge-case rows and reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

_SYLLABLES = "ka lo mi ne ru sa te vo pa di".split()
VOCABULARY = ["".join(parts) for parts in itertools.product(_SYLLABLES, repeat=3)]


def make_random_text(
    seed: object, n_words: int, vocabulary: Sequence[str] = VOCABULARY
) -> str:
    """Generate a text of ``n_words`` random words, deterministic for a given ``seed``."""
    return " ".join(random.Random(repr(seed)).choices(vocabulary, k=n_words))


def replace_random_words(text: str, seed: object, n_edits: int = 1) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    rng = random.Random(repr(seed))
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(VOCABULARY) + "x"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, duplicate, Unicode and very long rows. Non-null ids start at 9,000."""
    return [
        (9_000, None),
        (9_001, ""),
        (9_002, " \t\r\n "),
        (None, make_random_text("no id", 30)),
        (None, None),
        (9_003, make_random_text("twice", 70)),
        (9_003, make_random_text("twice", 70)),
        (9_003, make_random_text("same id", 40)),
        (9_004, "﻿ÉCOLE İstanbul 😀 漢字\x00 a b é\x1f "),
        (9_005, "é" * 50_000),
        (2**40, make_random_text("long", 60_000)),
    ]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return a multiset of rows for order-insensitive comparison, converting lists to tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def brute_force_connected_components(
    nodes: Sequence, has_edge: Callable[..., bool]
) -> list[set[int]]:
    """Return, for each node, the indices of all nodes in its connected component."""
    components = [{i} for i in range(len(nodes))]
    for left, right in itertools.combinations(range(len(nodes)), 2):
        if components[left] is not components[right] and has_edge(
            nodes[left], nodes[right]
        ):
            components[left] |= components[right]
            for i in components[left]:
                components[i] = components[left]
    return components


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
