"""Operators that prepare text corpora and embeddings for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
