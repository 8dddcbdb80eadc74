"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes, over the stored tables registered as views
under their own names, the rows the job of the same name must return. The
tests run these queries in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of one job."""
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Every job's reference SQL by job name."""
    return {name: load(name) for name in names()}
