"""Cleaning, tagging and shortening of address labels.

These operators run on distinct labels, stored in the ``entry`` column. An *item* is a keyword or
a single word with its role; a label's ``items`` are an ``array<struct<text, role>>``.
"""
