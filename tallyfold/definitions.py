"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

Each query is stored in its package's ``sql`` directory, is named after its result, and may use
the CTEs from any ``common_terms.sql``. The queries are written for clarity rather than scale;
the tests compare job output against them.
"""

from pathlib import Path

_COMMON_TERMS_NAME = "common_terms"


def load_sql_definitions() -> dict[str, str]:
    """Return the complete queries by name. A query named after a job defines its full result."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    ctes = ",\n".join(
        path.read_text("utf-8") for path in paths if path.stem == _COMMON_TERMS_NAME
    )
    return {
        path.stem: f"WITH\n{ctes}\nSELECT * FROM (\n{path.read_text('utf-8')})"
        for path in paths
        if path.stem != _COMMON_TERMS_NAME
    }
