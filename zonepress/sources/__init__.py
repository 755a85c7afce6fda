"""Readers and writers for Parquet folders, transfer files, the table store and databases."""
