"""Cohort reports, risk models and topic models for intensive-care records, built on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
