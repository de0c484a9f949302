"""Predefined queries over a directory of forest tables, each a function of ``(spark, data_dir)``.

The directory holds one ``<table>.parquet`` per table and is never modified: queries that write use
a new lake under the session's shared checkpoint directory. The ``*_sql`` modules provide equivalent
DuckDB SQL, which the tests use to compute expected results.
"""
