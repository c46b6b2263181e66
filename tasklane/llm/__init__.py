"""Preparation of text corpora for training language models.

Each module holds one operator over a table of texts, and below it the job that
applies the operator to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Python workers get this package's functions with their tasks, so executors
# need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
