"""PySpark collaborative filtering jobs for a movie rating service."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors only need numpy and pyarrow
# installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
