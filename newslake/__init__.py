"""Load, maintain and analyse a newspaper's article metadata on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle functions that run in Python workers by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
