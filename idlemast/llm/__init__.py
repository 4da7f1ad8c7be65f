"""Operators that prepare a text corpus for training language models.

Each operator has its own module and works on DataFrames. ``queries`` applies them to the tables in a data
directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
