"""Batch jobs that read input paths, run the operators and write the results."""
