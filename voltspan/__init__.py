"""Battery telemetry analytics for electric vehicle fleets, built on Spark DataFrames and streams."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
