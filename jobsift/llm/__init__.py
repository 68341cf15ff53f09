"""Preparing text corpora for language-model training: one module per operation.

Functions that run inside tasks travel with the job, so executors need only the
third-party libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
