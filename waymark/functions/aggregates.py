"""Aggregate expressions for consolidating a group's rows. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions import ColumnOrName


def common_value(value: ColumnOrName) -> Column:
    """Return the value shared by all rows, or null if any value differs or is null."""
    min_value = F.min(value)
    return F.when(
        F.bool_and(F.isnotnull(value)) & (min_value == F.max(value)), min_value
    )


def first_value_by(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Return the first non-null value in the given order."""
    return F.min_by(value, F.when(F.isnotnull(value), F.struct(*order_by)))


def last_value_by(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Return the last non-null value in the given order."""
    return F.max_by(value, F.when(F.isnotnull(value), F.struct(*order_by)))


def any_true(flag: ColumnOrName) -> Column:
    """Return whether ``flag`` is true for any row, treating null as false."""
    return F.bool_or(F.coalesce(flag, F.lit(False)))


def distinct_values(value: ColumnOrName) -> Column:
    """Collect the sorted distinct non-null values. Use only when the array itself is the result."""
    return F.sort_array(F.collect_set(value))
