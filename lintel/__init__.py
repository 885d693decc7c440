"""Lintel turns saved property-search pages into listing tables, market reports and price models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to serialize the few Python worker helpers with their tasks,
# so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
