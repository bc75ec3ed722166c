"""Batch jobs that take paths and dates, compose operators and write the results."""
