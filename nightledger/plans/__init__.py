"""Batch jobs.

Every job takes ``(spark, location)``, writes the tables it maintains and returns its result.
Each module has a DuckDB SQL reference implementation in ``<module>_sql.py``, used by the tests.
"""
