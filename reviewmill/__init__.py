"""App-store review analytics on Spark: ingestion, warehousing, text preprocessing and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so the package need not be installed on executors. This does not
# apply to broadcast variables, so they must hold only arrays and built-in containers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
