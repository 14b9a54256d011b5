"""Predefined queries over a folder of raw tables, each a function of ``(spark, data_dir)``.

Queries that persist data write to a new folder under the session's shared folder and read their result back
from it. ``sql/`` contains the reference DuckDB SQL that the tests compare query results against.
"""
