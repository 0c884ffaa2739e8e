"""Ship the code that runs inside Spark's Python workers along with each task.

Functions handed to ``mapInPandas`` or ``applyInPandasWithState`` are pickled
and run in executor processes, which need not have this package installed.
Registering their modules for pickling by value sends the function bodies
with the task instead of a reference to an importable module.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def run_in_workers(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark ships them to workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
