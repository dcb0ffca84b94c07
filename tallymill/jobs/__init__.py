"""Batch jobs that read inputs and publish datasets."""
