"""Jobs that process server fleet tables, composed from the operators.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data
also accept an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
Each package's ``expected_sql`` defines the expected results in DuckDB SQL for the tests.
"""
