"""Shelfscope: app-store catalogue and marketing campaign analytics on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that helpers used inside tasks are serialized with the task
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
