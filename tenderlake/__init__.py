"""Spark jobs that ingest, monitor and label public procurement notices."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few Python helpers that run inside tasks by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
