"""Brute-force reference implementations of the Spark jobs, suitable for small tables only."""
