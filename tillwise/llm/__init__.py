"""Operators that turn a raw text corpus into training data: filter, deduplicate, decontaminate, mix and shard.

They take and return DataFrames. ``jobs`` applies each of them to a directory of tables with production settings.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
