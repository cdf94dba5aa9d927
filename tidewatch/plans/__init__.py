"""Reusable DataFrame utilities for skewed keys, ordered scans and iterative graph algorithms."""
