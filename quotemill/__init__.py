"""Spark jobs that load, validate, version, analyse and forecast daily stock prices."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and the package doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
