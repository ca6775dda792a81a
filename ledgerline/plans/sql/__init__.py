"""Reference SQL for the warehouse jobs, for DuckDB over the raw extracts.

Each ``<job>.sql`` file states the job's result as one SELECT over the silver
and gold layers defined in ``warehouse_layers.sql``; the extracts are
expected as tables or views named after them. The tests compare every job
with its statement.
"""

from __future__ import annotations

from importlib import resources

_LAYERS = "warehouse_layers.sql"


def statement(name: str) -> str:
    """The complete SQL statement for job ``name``."""
    folder = resources.files(__package__)
    layers = folder.joinpath(_LAYERS).read_text()
    body = folder.joinpath(f"{name}.sql").read_text()
    return f"WITH\n{layers}\n{body}"


def oracle_statements() -> dict[str, str]:
    """Every job that has a reference statement, by name."""
    folder = resources.files(__package__)
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != _LAYERS)
    return {name: statement(name) for name in names}
