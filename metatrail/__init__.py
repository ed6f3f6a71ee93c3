"""Search, locate, trace and export the metadata of an ETL repository and its warehouse."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
