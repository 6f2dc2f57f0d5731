"""The jobs of the warehouse, and plain SQL statements of what several of them compute.

The ``sql`` folder holds, for several jobs, a standalone SQL statement over the
raw input tables (named ``games``, ``recommendations``, ``users`` and
``games_metadata``) that states the same result in another engine's dialect
(DuckDB).  The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
