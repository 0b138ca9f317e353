"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with an integer `doc_id` and a string
`text`. All other columns are ignored, so their names cannot collide with internal columns. The
`drop_*` functions return the remaining rows with all their original columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
