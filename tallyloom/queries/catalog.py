"""Query registry and the DuckDB reference SQL that the tests check results against.

Each statement in `sql/` defines a query's expected result and is written for clarity, not scale.
A `$name` placeholder refers to the shared subquery in `sql/steps/name.sql`.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tallyloom.queries import (
    dashboard,
    insights,
    loads,
    modelling,
    predictions,
    streams,
    validation,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        validation,
        modelling,
        loads,
        dashboard,
        insights,
        predictions,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

_SQL_DIR = files(__package__) / "sql"


def load_reference_sql() -> dict[str, str]:
    """Load the reference SQL for each query whose result can be expressed exactly in SQL."""
    paths = {name: _SQL_DIR / f"{name}.sql" for name in QUERIES}
    return {
        name: inline_subqueries(path.read_text("utf-8"))
        for name, path in paths.items()
        if path.is_file()
    }


def inline_subqueries(sql: str) -> str:
    """Recursively replace each `$name` placeholder with its shared subquery."""

    def load_subquery(match: re.Match) -> str:
        return f"(\n{inline_subqueries((_SQL_DIR / 'steps' / f'{match[1]}.sql').read_text('utf-8'))})"

    return re.sub(r"\$([a-z_]+)", load_subquery, sql)
