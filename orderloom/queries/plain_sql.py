"""Loader for the reference SQL files stored next to the jobs."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_sql_files(extra_dirs: Iterable[Path] = ()) -> dict[str, Path]:
    """Map statement names to SQL file paths in the job packages and ``extra_dirs``."""
    search_dirs = [*Path(__file__).parent.iterdir(), *extra_dirs]
    return {
        path.stem: path
        for directory in search_dirs
        if directory.is_dir()
        for path in directory.glob("*.sql")
    }


def load(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Load the named SQL statement, ready to run against views named after the input tables.

    A statement can reference others as tables by listing them on a ``-- uses:`` line. These
    dependencies are prepended as common table expressions.
    """
    sql_files = find_sql_files(extra_dirs)
    statements: dict[str, str] = {}

    def add_with_dependencies(cte_name: str) -> None:
        sql_text = sql_files[cte_name].read_text(encoding="utf-8").strip()
        for line in sql_text.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_with_dependencies(dependency.strip())
        statements.setdefault(cte_name, sql_text)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_text}\n)" for cte_name, sql_text in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
