"""Prepare text corpora for language-model training: filtering, deduplication, search and packing.

Each operator takes DataFrames and returns a DataFrame. ``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
