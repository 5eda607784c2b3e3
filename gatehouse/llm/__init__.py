"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame
and a thin ``*_job(spark, tables_dir)`` that runs it over the stored tables.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel by value, so the workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
