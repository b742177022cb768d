"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside the job modules is an independent, brute-force statement
of one job's result over the raw tables registered as views under their names.
The test suite runs them with DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for f in resources.files("mise.plans").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
