"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
stored tables.  Worker-side functions are shipped with each job, so executors
need the third-party libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
