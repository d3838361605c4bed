"""The reports stated once more in plain DuckDB SQL, against which the tests compare them.

Each file is named for what it computes, and may select from the raw tables and from other files.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    paths = [path for path in files(__name__).iterdir() if path.name.endswith(".sql")]
    return {path.name.removesuffix(".sql"): path.read_text("utf-8") for path in paths}


def names() -> list[str]:
    """The names of all statements."""
    return sorted(_load_definitions())


def get_statement(name: str) -> str:
    """The named statement, ready to run over the raw tables."""
    return build_standalone_query(f"SELECT * FROM {name}")


def build_standalone_query(select: str, **redefined: str) -> str:
    """``select`` behind the definitions of all the statements that it draws on."""
    known = _load_definitions() | redefined
    needed = {}

    def gather(text: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(text):
            if name in known and name not in needed:
                gather(known[name])
                needed[name] = known[name]

    gather(select)
    definitions = ",\n".join(f"{name} AS (\n{text})" for name, text in needed.items())
    return f"WITH {definitions}\n{select}" if needed else select


# The feature panel, with the fundamentals that were known at the time under its base metrics.
POINT_IN_TIME_PANEL = build_standalone_query(
    "SELECT * FROM feature_panel",
    panel_base_metrics=_load_definitions()["panel_base_metrics"].replace(
        "quarterly_fundamentals", "known_fundamentals"
    ),
)
