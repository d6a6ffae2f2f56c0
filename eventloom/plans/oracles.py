"""DuckDB reference SQL of the queries whose result plain SQL over the input tables can state.

Each statement sits beside its query's code as a ``*_SQL`` constant; this
module only gathers them by query name. The tables are expected as views
named like the input tables.
"""

from __future__ import annotations

from . import archive, backfill, metrics, schemas


MODULES = (schemas, archive, backfill, metrics)


def reference_queries() -> dict[str, tuple]:
    """Query name -> (query function, its reference SQL)."""
    found: dict[str, tuple] = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                query = name[:-4].lower()
                found[query] = (getattr(module, query), value)
    return found


def reference_sql() -> dict[str, str]:
    return {name: sql for name, (_, sql) in reference_queries().items()}
