"""All named queries: the public functions of each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "extract",
    "hierarchy",
    "roads",
    "addresses",
    "places",
    "graph",
    "quality",
    "changes",
    "streaming",
    "models",
)


def get_named_queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """The queries of some or all packages by name. Each takes a session and a data folder."""
    modules = [
        importlib.import_module(f"terranest.{package}.queries")
        for package in packages or PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
