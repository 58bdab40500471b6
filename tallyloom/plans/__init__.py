"""Batch jobs that combine operators with validation, writes and reporting."""
