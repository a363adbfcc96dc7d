"""Map municipality codes and measures across mergers, splits and code changes.

Event kinds are 10 rename, 20 creation, 21 restoration, 30 deletion, 31 to 34 merger, and 41 and 50
code change.
"""
