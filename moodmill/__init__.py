"""Incremental sentiment classification and clustering of text tables and streams on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
