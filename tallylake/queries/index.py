"""Registry of all built-in queries, keyed by name."""

import inspect

from tallylake.queries import (
    audits,
    estimates,
    gold,
    ingest,
    layers,
    ledger,
    privacy,
    streams,
)

QUERIES = {
    name: function
    for module in (ingest, layers, gold, audits, privacy, ledger, streams, estimates)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
