"""Reference SQL (DuckDB dialect) stating the results of the jobs that plain SQL can express.

Each ``.sql`` file beside this module is named after the job it states and reads the input tables
as views of the same names.  The test suite runs them over the bundled tables and compares them
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
