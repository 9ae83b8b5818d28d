"""Retail sales analytics on Spark: raw sales extracts in, a star schema and
subject reports out.

Functions of this package that run inside Spark tasks (Pandas UDFs and
``mapInPandas`` steps) are shipped to executors by value, so executors only
need PySpark, pandas and pyarrow, not this package.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
