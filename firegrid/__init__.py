"""Wildfire-risk analytics on stock Spark: spatial joins, alert streams and the alert store."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow and pandas UDFs by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
