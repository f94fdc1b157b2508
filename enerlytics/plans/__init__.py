"""End-to-end jobs. Each public job takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is the folder holding the raw tables as ``<name>.parquet``.
Jobs whose purpose includes writing a table write it under the session's
shared folder (``spark.checkpoint.dir``) and return the table read back.
"""
