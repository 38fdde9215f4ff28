"""Make the package's executor-side Python code available to Python workers.

Functions that run inside tasks (``mapInPandas``, ``applyInPandasWithState``)
are serialised with cloudpickle. Registering the package for pickling by
value ships their code with each task, so workers need not have the package
installed or on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_package_code() -> None:
    global _done
    if _done:
        return
    cloudpickle.register_pickle_by_value(sys.modules["txsentry"])
    _done = True
