"""churnscope: customer-churn and product-listing analytics on Apache Spark.

The library is a set of DataFrame -> DataFrame operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
Structured Streaming jobs (``streaming``) and end-to-end jobs that bind the
operators to a folder of input tables (``plans``).
"""

__version__ = "0.1.0"
