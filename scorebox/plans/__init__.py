"""Batch jobs that read a source, validate it and publish tables."""
