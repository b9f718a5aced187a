"""Consumer-transaction analytics on Spark: ingestion, marts, data quality, statistics and forecasting."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python kernels by value so that they ship with each task and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
