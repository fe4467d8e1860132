"""Operators that prepare text corpora, vectors and conversations for model training."""

import sys

from pyspark import cloudpickle

# Executors get the functions of this package with each task, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
