"""Predefined reports over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each module has a companion ``*_sql`` module that computes the same results in plain DuckDB SQL. The
tests compare the two.
"""
