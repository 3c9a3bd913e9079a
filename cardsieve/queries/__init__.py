"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that also write files take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``_sql`` module with DuckDB SQL reference
implementations, used to verify the results independently.
"""
