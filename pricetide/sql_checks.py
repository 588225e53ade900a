"""SQL statements that state what a query returns, for checking the Spark jobs.

Each ``<name>.sql`` file sits in a ``sql`` folder beside the operators it
describes.  The statements are written for DuckDB over the stored tables
registered as views under their own names, and serve as independent,
brute-force definitions in the test suite.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def available() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.glob("**/sql/*.sql"))}


def sql_for(name: str) -> str:
    """The checking SQL of query ``name``."""
    return available()[name].read_text()
