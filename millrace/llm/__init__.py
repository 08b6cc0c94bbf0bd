"""Operators that prepare text for training language models: extract, filter, deduplicate, sanitise, tokenize.

Nothing else in the library depends on this package. Its task functions are pickled by value, so executors need
NumPy, PyArrow and ``regex`` but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
