"""Jobs that apply the operators to the bank's tables.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that also write tables
or models take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` module next to a job module holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
