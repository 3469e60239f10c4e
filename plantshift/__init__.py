"""Decide which factory should make each product, from order history, on Spark.

``plans`` and ``streaming`` contain the runnable jobs. They are built from ``operators`` (DataFrame
transformations), ``functions`` (column expressions) and ``sources`` (table readers and writers).
"""

__version__ = "0.1.0"
