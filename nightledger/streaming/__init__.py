"""Streaming jobs.

Every job takes ``(spark, location)``, processes the data that has arrived since its last run and
returns the table it maintains. ``<module>_sql.py`` defines the expected final tables in DuckDB SQL
for the tests.
"""
