"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames and, at its end, the job that
applies it to a whole table of a corpus folder. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so that the
# library needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
