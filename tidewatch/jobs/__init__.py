"""Batch jobs that apply operators to a warehouse. Each is safe to retry after a failure."""
