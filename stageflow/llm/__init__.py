"""Operators for preparing text corpora and vector sets for language-model training.

Functions of this package travel to the executors by value, so a cluster needs
only the third-party libraries installed there, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
