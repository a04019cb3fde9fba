"""Batch jobs that compose operators and write the results to files, tables and logs."""
