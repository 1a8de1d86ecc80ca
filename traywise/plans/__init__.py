"""Named queries. Each takes a SparkSession and the directory containing the chain's tables.

Queries that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Most have an independent reference implementation in DuckDB SQL in ``sql/``.
"""
