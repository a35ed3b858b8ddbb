"""Marketplace analytics on Spark.

The package turns the raw files of an online marketplace (orders, items,
payments, reviews, customers, sellers, products, locations) into typed raw
tables, a star-schema warehouse and an order-metrics view, and answers
business questions about revenue, delivery, retention, payments, freight,
sellers, product affinity and purchase timing.  Every transform is a
function from DataFrames to DataFrames made of Spark built-ins, so Catalyst
plans, prunes and pushes down the work and it runs unchanged on a cluster.

Layout:

* ``sources``   -- raw schemas, readers, the snapshot table store, CSV export
* ``functions`` -- Column helpers (truncated means, hour counting, formats)
* ``operators`` -- reusable relational building blocks (first row per key,
  distributed equal-count tiles, data checks, graph iterations, sampling)
* ``plans``     -- the warehouse, the metrics view and every analysis
* ``streaming`` -- Structured Streaming versions of the incremental jobs
* ``jobs``      -- one entry function per named job, taking a session and
  the folder that holds the raw tables
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
