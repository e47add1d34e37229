"""The final stage of an all-sources graph search, run by each task on one region's arrays.

This code is pickled by value with the tasks, so executors need NumPy and Arrow, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
