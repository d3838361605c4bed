"""Test helper for writing synthetic embeddings to a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


def write_embeddings(data_dir: Path, rows: Sequence[tuple]) -> str:
    """Write (vec_id, embedding) rows to the ``embeddings`` table as float32 and return ``data_dir``."""
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float32()))
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": vectors}), data_dir / "embeddings.parquet"
    )
    return str(data_dir)
