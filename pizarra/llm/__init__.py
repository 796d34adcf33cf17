"""Operators for preparing language-model training data from document tables."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
