"""shoplens: customer and social analytics for an online shop on Spark.

Subpackages: ``sources`` (table schemas and readers), ``functions`` (shared
column expressions, exact rounding, quantiles, top-k), ``operators``
(DataFrame jobs), ``ml`` (features and models), ``streaming`` (ingest and
live statistics) and ``plans`` (one report per function over a warehouse
folder).
"""

__version__ = "0.1.0"
