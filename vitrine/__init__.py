"""vitrine: marketplace analytics on Spark.

Loads and validates marketplace exports (orders, items, payments, products,
customers, sellers, reviews, survey points), builds sales, customer-segment
and seller marts, keeps nested order and product documents current in batch
or with Structured Streaming, and answers geographic, fuzzy-search, profiling
and request-log questions -- all as DataFrame plans that Catalyst optimises.

Layout:
    sources    -- table readers with declared schemas, CSV/JSON sinks, snapshot store
    functions  -- column expressions (geodesics, trigrams, ids) and scale-safe ranking
    operators  -- DataFrame -> DataFrame building blocks, one module per domain
    plans      -- jobs: read the raw tables from a folder and run an operator chain
    streaming  -- Structured Streaming jobs over the order change feed
"""

__version__ = "0.1.0"
