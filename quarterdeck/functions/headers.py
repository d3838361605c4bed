"""Resolve raw input columns by name, ignoring case and surrounding whitespace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.columns import quoted
from quarterdeck.functions.text import WHITESPACE_CHARS

# Metadata key set on a column that is missing from some of the unioned files. It lists one such
# file for each distinct set of columns.
ABSENT_FROM = "absent_from"


def header_key(name: str) -> str:
    """Normalize a column name for matching: strip whitespace and byte-order marks, and lowercase."""
    return name.strip(WHITESPACE_CHARS).lower()


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


class ColumnResolver:
    """Resolves the columns of a raw input by any of their accepted aliases."""

    def __init__(self, raw_df: DataFrame, description: str) -> None:
        self._description = description
        self._names = {header_key(name): name for name in reversed(raw_df.columns)}
        self._absences = {
            header_key(field.name): set(field.metadata.get(ABSENT_FROM, ()))
            for field in raw_df.schema
        }

    def find(self, *aliases: str) -> list[str]:
        """Return the quoted names of the input columns that match ``aliases``."""
        return [quoted(self._names[name]) for name in aliases if name in self._names]

    def required(self, *aliases: str, dtype: str = "string") -> Column:
        """Like ``optional``, but raise ``MissingColumnError`` if a file has none of the aliases."""
        message = f"the {self._description} input has no '{aliases[0]}' column"
        missing_file_sets = [
            self._absences[name] for name in aliases if name in self._absences
        ]
        if not missing_file_sets:
            raise MissingColumnError(message)
        if invalid_files := set.intersection(*missing_file_sets):
            raise MissingColumnError(f"{message} in {min(invalid_files)}")
        return self.optional(*aliases, dtype=dtype)

    def optional(self, *aliases: str, dtype: str = "string") -> Column:
        """Coalesce the matching columns, since unioned files may each use a different alias."""
        cast_exprs = [
            f"CAST({column} AS {dtype})" for column in self.find(*aliases) or ["NULL"]
        ]
        return F.expr(f"coalesce({', '.join(cast_exprs)})")
