"""Vehicle-trajectory analytics on Spark: labels, features, training sets, models and monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialized with
# their task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
