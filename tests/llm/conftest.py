"""Fixtures for small test corpora. All texts, insults and credentials in them are synthetic."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally, added to inputs to catch name collisions.
CLASHING_COLUMNS = (
    "row row_key score start end spans fingerprint group n_words label count".split()
)


@pytest.fixture(scope="session")
def corpus(table) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory for multi-partition (doc_id, text) DataFrames with ``CLASHING_COLUMNS``."""

    def build_corpus(rows: Iterable[tuple]) -> DataFrame:
        documents = table(rows, "doc_id long, text string").coalesce(3)
        return documents.withColumns(
            {name: F.lit("extra") for name in CLASHING_COLUMNS}
        )

    return build_corpus
