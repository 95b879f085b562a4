"""Structured Streaming jobs over arriving clickstream and order-line files.

Every stream reads a folder of arriving Parquet files with a declared
schema, keeps its progress in a checkpoint under the cluster's shared
checkpoint folder, and writes through an exactly-once sink (the Parquet
file sink, or an idempotent per-batch overwrite), so a stop and restart at
any point gives the same final rows.
"""
