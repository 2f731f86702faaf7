"""Predefined queries over a data directory (see `lariat.sources.tables`), each taking `(spark, data_dir)`.

Queries that write data use their `output` path, which defaults to a new directory under `spark.checkpoint.dir`.
Where a query has a DuckDB SQL equivalent, it is defined next to the query and the tests compare their results.
"""
