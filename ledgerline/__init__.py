"""ledgerline: order-to-cash, trade-spend, point-of-sale and costing analytics on Spark.

Every model is a function from DataFrames to a DataFrame, so the whole warehouse is one
lazy Catalyst plan per output.  ``ledgerline.jobs`` wraps each model with a reader that
takes a folder of raw Parquet tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
