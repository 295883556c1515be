"""Predefined queries, each called as ``query(spark, folder)`` on a directory of Parquet tables.

Queries that run a full job create fresh output and state directories in the session's scratch space and
return the job's output. Each ``*_sql`` module is an independent reference implementation in DuckDB SQL.
"""
