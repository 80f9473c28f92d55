"""Every job and report as a function of a session and the folder of an exported dataset.

A query never changes the export. Jobs that write run on a working copy in the shared scratch
folder, and return what they stored. Beside a query ``name`` stands ``NAME_SQL``: the same result
in plain DuckDB SQL, without the columns that are free to vary, which the tests compare it with.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "ingestion",
    "landing",
    "streams",
    "documents",
    "loading",
    "maintenance",
    "dashboards",
    "events",
    "categories",
    "monitoring",
    "history",
    "estimates",
)


@dataclass(frozen=True)
class Query:
    """A query's function, and the SQL that stands beside it, if any."""

    area: str
    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def catalogue() -> dict[str, Query]:
    """The public functions of the modules in ``AREAS``, by name."""
    queries = {}
    for area in QUERY_MODULES:
        module = importlib.import_module(f"{__name__}.{area}")
        for name, member in vars(module).items():
            is_own = inspect.isfunction(member) and member.__module__ == module.__name__
            if is_own and not name.startswith("_"):
                queries[name] = Query(
                    area, member, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
