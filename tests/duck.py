"""Library functions by name, and DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os

import duckdb

from shipscope.sources.tables import TABLE_NAMES

QUERY_MODULES = [
    "shipscope.operators.loading",
    "shipscope.operators.quality",
    "shipscope.operators.facts",
    "shipscope.operators.customers",
    "shipscope.operators.reviews",
    "shipscope.operators.delivery",
    "shipscope.operators.sellers",
    "shipscope.operators.geo",
    "shipscope.operators.neighbors",
    "shipscope.plans.sampling",
    "shipscope.plans.models",
    "shipscope.plans.promises",
    "shipscope.streaming.feeds",
]


def find_query(name: str):
    """The library function of that name, searched over the query modules."""
    for mod in QUERY_MODULES:
        m = importlib.import_module(mod)
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
