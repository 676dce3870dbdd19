"""Corpus preparation for language model training: scanning, filtering, deduplication and mixing.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value, so executors need numpy and pyarrow but do not need
# this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
