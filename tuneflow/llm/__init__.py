"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrame to DataFrame;
``jobs`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are shipped by value, so workers need
# only the installed libraries, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
