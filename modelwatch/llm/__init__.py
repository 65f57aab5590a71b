"""Corpus preprocessing for LLM training: filtering, deduplication, scanning, tokenization and sharding.

Each operator has its own module and works on DataFrames or columns; ``jobs`` applies them to the tables
in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

from modelwatch import functions

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(functions)
