"""Text corpus preparation for language model training: classification, deduplication, mixing, packing and archiving.

Spark handles partitioning, shuffles and joins, while NumPy processes Arrow batches inside tasks. No other part of the
library imports this package. Its code is pickled by value, so executors need NumPy and PyArrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
