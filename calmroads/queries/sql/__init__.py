"""Brute-force DuckDB reference implementations of the queries that can be expressed exactly in SQL.

They read the same tables as the Spark jobs but share no code with them, and the tests compare the results. ``NAME.sql``
implements the query of that name. A ``$part`` placeholder expands to the CTEs in ``shared/part.sql``.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template


def _read_sql_files(directory: Traversable) -> dict[str, str]:
    sql_files = (file for file in directory.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in sql_files
    }


def load_statements() -> dict[str, str]:
    """Return the SQL statements keyed by query name. They expect each input table as a view of the same name."""
    package_dir = files(__name__)
    shared_ctes = _read_sql_files(package_dir / "shared")
    return {
        name: Template(sql).substitute(shared_ctes)
        for name, sql in sorted(_read_sql_files(package_dir).items())
    }
