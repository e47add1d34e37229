"""Operators that turn a document corpus into training data for language models.

Unlike the rest of the library, most of them run NumPy and Arrow inside tasks. Their code is pickled
by value with each task, so executors need those packages installed, but not ``citelapse``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
