"""Bid-log analytics and bid prediction for an ad exchange, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions used in Python tasks are serialized with the task.
# Executors need NumPy and Arrow, but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
