"""Batch jobs that write tables: loads, imports, repairs and report refreshes.

Each module first defines its job, which takes input and output locations. The ``(spark, data_dir)`` functions
that follow run the job on the Parquet tables in ``data_dir`` and return its results. They write to a temporary
copy, leaving ``data_dir`` unchanged.
"""
