"""Discovery of the built-in queries by name, used by the CLI and the tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradeloom import queries

_HELPER_MODULES = ("catalog", "common")


@dataclass(frozen=True)
class Query:
    """A query function and its SQL equivalent, if it can be expressed in plain SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The first line of the query's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Discover the public query functions in this package whose first parameters are ``(spark, data_dir)``."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name in _HELPER_MODULES:
            continue
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries_by_name[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return dict(sorted(queries_by_name.items()))
