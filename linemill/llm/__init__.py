"""Operators that turn a document corpus into training data for language models.

They take a DataFrame with an integer `doc_id` and a string `text`. `corpus` documents how nulls,
duplicate ids and extra columns are handled, and `queries` runs each operator on a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and PyArrow installed but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
