"""txrisk: Spark-native analytics for finding illicit transactions.

The library reads time-stepped transaction tables (features, labels, payment edges,
model score logs, tuning trials and tree dumps), cleans and labels them, builds temporal
splits and validation folds, fits MLlib classifiers and returns every evaluation as a
DataFrame. All work is expressed as lazy DataFrame plans so Catalyst can prune columns,
push filters into the Parquet scan and pick join strategies at run time.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on executors (Arrow batch functions, stateful stream handlers) are
# shipped by value, so worker processes need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
