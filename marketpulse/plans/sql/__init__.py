"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark jobs.

Each file is named after the query it checks and reads the warehouse
tables as views of the same names.  Defaults that the jobs derive from
the data (clocks, windows) are derived the same way here.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
