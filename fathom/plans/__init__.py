"""Named jobs over the operational tables.

Each public job takes ``(spark, base)``, where ``base`` is the folder holding the tables, and
returns a lazy DataFrame.  Jobs that must write (tables, landing files, stream state) write below
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named like the tables."""
    return resources.files("fathom.plans").joinpath("sql", f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement of their result."""
    folder = resources.files("fathom.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
