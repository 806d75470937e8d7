"""Registry of built-in queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tallylake.queries import analytics, current, ingest, predictions, quality, streams

SQL_FOLDER = Path(__file__).parent / "sql"
_USES_DIRECTIVE = "-- uses:"
_AGAIN_DIRECTIVE_PATTERN = re.compile("^-- again: (.*)$", re.MULTILINE)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in (ingest, current, analytics, quality, predictions, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_expected_sql(name: str, folder: Path = SQL_FOLDER) -> str:
    """Build a single DuckDB statement over the input tables from ``<name>.sql``.

    The files are written for clarity rather than speed, and share no code with the Spark plans that are tested
    against them. A ``-- uses: a, b`` directive includes those files from ``SQL_FOLDER`` as CTEs. Inside a
    ``WITH`` clause, ``-- again: a, b`` inlines them again, so they read any tables that clause has redefined.
    """
    ctes: dict[str, str] = {}

    def expand_again_directive(match: re.Match) -> str:
        return "".join(
            f", {dep} AS (\n{(SQL_FOLDER / f'{dep}.sql').read_text()})"
            for dep in match[1].split(", ")
        )

    def add_cte(table: str, sql_dir: Path) -> None:
        sql = (sql_dir / f"{table}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dep in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dep.strip(), SQL_FOLDER)
        ctes.setdefault(
            table,
            f"{table} AS (\n{_AGAIN_DIRECTIVE_PATTERN.sub(expand_again_directive, sql)})",
        )

    add_cte(name, folder)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
