"""Built-in jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` contains the tables defined in :mod:`wordwash.sources.tables`. Jobs that write output
also accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Jobs that can be expressed in SQL are followed by a ``<JOB>_SQL`` constant: an equivalent DuckDB
query over views named after the tables. The tests compare each job with its reference query.
"""
