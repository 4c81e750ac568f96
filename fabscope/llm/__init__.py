"""Operators that prepare text for language-model training.

Python functions of this package travel to the executors by value, so the
workers need only the third-party libraries, not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
