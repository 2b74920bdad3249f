"""The jobs: recommendation relations, reports, checks, summaries and exports.

``sql/`` holds, for many jobs, the same result written as plain SQL over the
input tables (DuckDB dialect); the tests run both and compare them.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def expected_sql() -> dict[str, str]:
    """Job name -> SQL text that computes the same rows from the raw tables."""
    out = {}
    for f in sorted(os.listdir(_SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(_SQL_DIR, f), encoding="utf-8") as fh:
                out[f[:-4]] = fh.read()
    return out
