"""Batch and streaming readers for text files, typed files and the Parquet archive."""
