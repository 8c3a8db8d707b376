"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file computes, over the raw tables registered as views under their own
names, the same rows as the query of that name. The tests run them in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
