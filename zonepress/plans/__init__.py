"""Batch jobs. Each takes ``(spark, source)`` and returns a DataFrame; those that write also take a ``target``."""
