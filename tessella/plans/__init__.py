"""Workloads: operators bound to input tables or files, producing the published tables.

Each table-bound function takes ``(spark, base_dir)`` where ``base_dir`` holds the input
tables as ``<name>.parquet``; each path-bound job takes explicit input and output paths.
"""
