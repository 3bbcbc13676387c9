"""Item and answer sheet analysis: response counts, answer key checks and item response models.

Spark partitions the sheets and aggregates the partial results. Each task processes a booklet's
sheets as a matrix, avoiding the 40x increase in rows from exploding to one row per answer.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
