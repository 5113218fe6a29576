"""Batch jobs. Each takes its dates and paths as arguments and is safe to rerun after a failure."""
