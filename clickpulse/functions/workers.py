"""Python code that runs inside Spark tasks.

Functions passed to ``mapInPandas`` or ``applyInPandasWithState`` are
serialised by value when their module is registered here, so executors only
need pandas and pyarrow, not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise the functions of ``module_name`` by value for Python workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
