"""Keyed event streams and the tables derived from them, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that functions run in Python workers don't require the package to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
