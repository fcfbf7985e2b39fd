"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file computes one query by brute force over the stored tables, which
are registered as views under their table names.  Tests compare the Spark
jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference statement for query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
