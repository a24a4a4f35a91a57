"""Operators that turn a document corpus into training data for language models.

Each operator takes and returns DataFrames; ``jobs`` applies them to a directory of tables. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
