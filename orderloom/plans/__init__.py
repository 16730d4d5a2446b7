"""Named queries over a directory of tables; each is a function of ``(spark, data_dir)``.

The ``*_sql`` modules provide equivalent DuckDB SQL queries to validate the results independently.
"""
