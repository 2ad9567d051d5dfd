"""Lakewright: PySpark jobs that turn raw data lake files into history tables, features, models and forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value with each Python task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
