"""Batch jobs and reports. Every function here that takes ``(spark, data_dir)`` is a runnable query."""
