"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that run a job use a temporary warehouse and return the job's output. Each module has a
companion ``<module>_sql`` with equivalent DuckDB SQL, in constants named after the queries in upper
case. This reference SQL is written for clarity rather than scale, and the tests compare the results.
"""
