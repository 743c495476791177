"""Preparing text corpora for model training: cleaning, de-duplication, mixing, sharding and packing."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors whole, which therefore need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
