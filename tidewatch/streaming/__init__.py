"""Structured Streaming jobs. Each ``start_*`` function starts or resumes a streaming query.

Without ``every``, the query processes all available input and then stops. With it, the query
keeps running and uses ``every`` as its trigger interval.
"""
