"""Shipping worker-side Python code with the task.

Functions that run inside Python workers (store clients, pandas functions of
stateful streams) live in a few small modules.  Registering those modules for
pickling by value sends their code with each task, so executors need only
PySpark itself, not an installed copy of this package.
"""

from __future__ import annotations

import sys
from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(*modules: ModuleType | str) -> None:
    """Pickle the given modules' functions and classes by value."""
    for module in modules:
        mod = sys.modules[module] if isinstance(module, str) else module
        cloudpickle.register_pickle_by_value(mod)
