"""Operators that prepare a text corpus for training language models.

Input DataFrames need a `text` column, plus a `doc_id` of type long for operators that compare rows.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
