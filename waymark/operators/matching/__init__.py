"""Match client addresses against the register level by level, trying exact matches before fuzzy ones.

The match status is OK_1 (one exact match), OK_2 (fuzzy match), OK_3 (multiple matches), KO_10
(no candidate is similar enough), KO_11 (no candidates) or, if requested, KO_12 (ambiguous).
"""
