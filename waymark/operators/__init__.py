"""Table-level operators: DataFrame transformations that never read or write stored tables."""
