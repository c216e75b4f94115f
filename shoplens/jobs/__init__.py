"""Batch jobs that read their inputs, write to the given paths and report their results."""
