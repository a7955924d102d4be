"""docstream: keep one document per customer up to date from two JSON record streams, on Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (tables, streams, archives, the document store),
``streaming`` (the customer and order jobs) and ``plans`` (the queries).
"""
