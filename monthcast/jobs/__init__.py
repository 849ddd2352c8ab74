"""Batch jobs that execute plans and write the results."""
