"""Shipping UDF code to Python workers.

Modules that define the bodies of Arrow or pandas UDFs register themselves so
their functions are serialised by value: workers then need only PySpark,
NumPy, pandas and PyArrow, not this package on their import path.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
