"""Query plans, with one package per source or audience. Nothing here writes a table.

In each package, ``queries`` holds entry points that take ``(spark, data_dir)``, and the other modules hold the
underlying DataFrame transformations. Each ``.sql`` file is an independent DuckDB implementation of the same query.
"""
