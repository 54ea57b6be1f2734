"""Built-in reports. Each is a function ``(spark, lake_dir) -> DataFrame`` over a directory of raw tables.

Reports that need saved tables build them in a scratch inventory, so they never touch a real one. Most have a sibling
``.sql`` file of the same name that defines the expected result in plain SQL; see ``definitions``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all reports keyed by name, discovered from the public functions of each subpackage."""
    package_names = (
        module.name
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        if module.ispkg
    )
    return {
        name: function
        for package in map(importlib.import_module, package_names)
        for name, function in vars(package).items()
        if inspect.isfunction(function)
        and function.__module__ == package.__name__
        and not name.startswith("_")
    }
