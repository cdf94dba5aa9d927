"""Event analytics and data-platform monitoring on PySpark."""

__version__ = "0.1.0"
