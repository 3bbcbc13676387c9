"""Text corpus preparation for training: deduplication, filtering, mixing, packing and storage.

Operators that add columns preserve all input columns, but overwrite any that has the same name as
an output column. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
