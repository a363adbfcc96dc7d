"""Predefined queries. Each takes a SparkSession and the directory containing the input tables.

Queries that wrap a job run it in a scratch warehouse and return its output. Where a query can be
expressed in SQL, a sibling ``*_sql`` module provides the DuckDB version, and tests compare the two.
"""

from datetime import date

# The editions of the territory sources that the queries compare and build on.
PREVIOUS_VINTAGE = 2023
VINTAGE = 2024
PREVIOUS_EDITION = date(PREVIOUS_VINTAGE, 1, 1)
EDITION = date(VINTAGE, 1, 1)

# The register's snapshot date, and the period over which municipality code changes are tracked.
REGISTER_DATE = date(2024, 7, 1)
HISTORY_START = date(2009, 1, 1)
GEOGRAPHY_DATE = date(2025, 1, 1)
