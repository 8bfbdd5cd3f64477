"""Heart attack risk prediction on Spark: cohorts, data validation, feature preparation, training and scoring."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
