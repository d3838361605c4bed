"""Small helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Return a SQL double literal that round-trips ``value`` exactly."""
    return f"double('{float(value)!r}')"


def double_array_sql(values: Iterable[float]) -> str:
    """Return the SQL expression for a literal array of doubles."""
    return f"array({', '.join(map(double_literal, values))})"


def string_array(values: Iterable[str]) -> Column:
    """Return a literal array of strings as a Column."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
