"""Reference SQL queries (DuckDB dialect) that define the jobs' expected output over the input tables.

Each query is named after its job and stored in an adjacent ``sql`` directory. The queries are written for
clarity rather than scale, and the tests compare job output against them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Load the reference queries keyed by job name, each prefixed with the shared view definitions."""
    views_sql = (_PACKAGE / "sources" / "input_views.sql").read_text(encoding="utf-8")
    return {
        path.stem: f"{views_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }
