"""Operations for preparing language-model training data, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Executors receive this package's functions with each job, so they need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
