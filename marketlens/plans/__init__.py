"""The marketplace reports, one lazy DataFrame per report.

Beside each module lie ``<report>.sql`` files: independent DuckDB statements
over the stored tables that state what the matching report returns. The test
suite runs both and compares them; :func:`reference_sql` reads one.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The independent SQL statement of report ``name``, or None if it has none."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all reports that carry an independent SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
