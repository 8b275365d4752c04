"""Spark-native analytics for Windows security event logs."""

from pyspark import cloudpickle as _cloudpickle

import eventlens as _self

# Functions that run inside Python workers (Arrow-batched UDFs, grouped and
# stateful map functions) are shipped by value, so executors need no copy of
# this package installed.
_cloudpickle.register_pickle_by_value(_self)
