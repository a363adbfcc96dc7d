"""The territory hierarchy: its sources, construction, roll-ups and navigation."""
