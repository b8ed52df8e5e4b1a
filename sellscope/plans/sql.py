"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file beside the plan modules computes a query's result directly
over the input tables registered as views under their own names. The test suite runs
them with DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this package."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
