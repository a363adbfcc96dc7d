"""Readers and writers: input tables, delimited files, GeoJSON, web pages and stored results."""
