"""Readers and writers for landed source data, the Parquet store and relational databases."""
