"""DuckDB SQL stating what some queries return, used to test the Spark jobs.

Each `<query>.sql` file in this folder computes the named query over the
project tables registered as views under their own names. Queries that need
annotation files parsed, or that are approximate by design, have no SQL here;
their tests use brute-force Python instead.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
