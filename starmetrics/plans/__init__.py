"""Named analytical jobs over the encounter star schema.

Each job takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds the
star-schema tables as ``<name>.parquet``, plus keyword parameters with
documented defaults, and returns a lazy DataFrame. The same logic is
available on DataFrames through the operator-level functions each module
exposes, so users can swap in their own tables.
"""
