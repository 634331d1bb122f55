"""Spark jobs. Each takes ``(spark, data_dir)``, reads its tables from that directory and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A ``.sql`` file next to a job holds the equivalent DuckDB query, used in tests.
"""
