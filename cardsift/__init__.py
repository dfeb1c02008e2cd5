"""Card-fraud analytics on Apache Spark: payment ingestion, feature engineering, signal reports and model comparison."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.2"

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
