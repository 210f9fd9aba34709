"""Predefined jobs that run on a data directory containing the standard tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write results also take
``out_dir``, which defaults to a new directory under the cluster's shared checkpoint directory.

Each job module has a matching ``_sql`` module with unoptimised, row-level reference implementations in plain DuckDB
SQL. The tests validate the jobs against these queries.
"""
