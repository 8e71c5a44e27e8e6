"""Basketball matchup analytics and tournament forecasts on Apache Spark."""

import sys

from pyspark import cloudpickle

from hoopcast.settings import Semantics, Settings

__all__ = ["Semantics", "Settings"]

# Pickle by value so that the few NumPy helpers used inside tasks are serialised with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
