"""Spark jobs, grouped by topic.

Each module starts with its predefined queries, which take a SparkSession and a data directory and return
a DataFrame, followed by the helpers they are built from. The data directory is read-only. Queries that
write tables use a new directory under ``spark.checkpoint.dir``, which makes them a safe way to preview
a job; the commands in ``venuelake.cli`` run the same jobs against a persistent catalog.

The ``sql`` directory has equivalent DuckDB SQL for many of the queries. The tests compare their results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the job functions whose only required parameters are ``spark`` and ``data_dir``, keyed by name."""

    def get_required_params(function: Callable) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]

    modules = [
        info.name
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if not info.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if get_required_params(function) == ["spark", "data_dir"]
    }
