"""Operators that turn web pages, documents and conversations into training data for language models."""

import sys

from pyspark import cloudpickle

# Serialize the batch kernels by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
