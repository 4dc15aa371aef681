"""Batch jobs, grouped by domain. Each provides DataFrame transformations and a query taking ``(spark, data_dir)``."""
