"""Reference SQL for the reports, for checking them against another engine.

Each ``<report>.sql`` file beside the module that implements a report states
its result in plain SQL (DuckDB dialect) over the stored tables registered as
views under their own names. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text, for every .sql file in the package."""
    return {path.stem: path.read_text() for path in sorted(PACKAGE_ROOT.rglob("*.sql"))}
