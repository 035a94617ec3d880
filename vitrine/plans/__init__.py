"""Jobs: each reads the raw exports from a folder and runs an operator chain.

Every job is a function ``job(spark, root) -> DataFrame`` where ``root`` is the
folder holding the raw tables as ``<name>.parquet``.
"""
