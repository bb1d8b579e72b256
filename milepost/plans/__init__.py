"""Predefined queries over a dataset folder, each a function of ``(spark, data_dir)``.

A query binds an analysis, model or job to the dataset's tables and the standard settings. Jobs run
end to end in a work folder, and the query returns the job's output.

Where a query can be expressed in SQL, the adjacent ``NAME_SQL`` constant is a simple reference
implementation for DuckDB, over views named after the tables. Tests compare each query against it.
"""
