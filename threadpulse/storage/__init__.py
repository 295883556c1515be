"""Parquet storage that tolerates executor loss, interrupted jobs and reruns."""
