"""Registry of all built-in reports, keyed by name."""

from inspect import getmembers, isfunction

from quarterdeck.queries import (
    collection,
    dashboard,
    evaluation,
    market,
    modelling,
    panel,
    publishing,
    sentiment,
)

_REPORT_MODULES = (
    collection,
    sentiment,
    market,
    panel,
    modelling,
    evaluation,
    publishing,
    dashboard,
)

REPORTS = {
    name: report
    for module in _REPORT_MODULES
    for name, report in getmembers(module, isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}
