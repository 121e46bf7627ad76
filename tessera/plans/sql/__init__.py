"""Reference SQL (DuckDB dialect) stating what a job returns.

Each ``<query>.sql`` file reads the project tables as views under their own
names, uses the same default parameters the job picks from the data, and
returns the job's columns. The test suite compares each job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file in this package."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
