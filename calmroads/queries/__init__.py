"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a flat DataFrame.

The folder holds the input tables defined in ``calmroads.sources.schemas`` as ``NAME.parquet``. Queries that persist
data write to a new workspace under ``spark.checkpoint.dir`` and report on the stored output. To customise the output
folder or the rules, call the underlying functions in ``calmroads.plans`` directly.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public query function in this package, keyed by function name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if not module_info.ispkg
    )
    return {
        name: query
        for module in map(importlib.import_module, module_names)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
