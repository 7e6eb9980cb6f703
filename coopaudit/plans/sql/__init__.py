"""Reference SQL of the reports, one DuckDB statement per ``<report>.sql`` file.

Each statement restates what its report returns over the same tables (registered as
views under their table names) in plain SQL, and the tests compare the Spark report with
it row by row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
