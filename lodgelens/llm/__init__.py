"""Preparing text corpora for language-model training: filters, near-duplicates, mixing, tokens.

Every operator takes DataFrames and column names and returns a DataFrame.
``queries`` applies the operators to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the tasks that call
# them, so the executors need its libraries but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
