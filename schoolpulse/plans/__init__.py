"""Batch jobs that connect sources, operators and stored tables."""
