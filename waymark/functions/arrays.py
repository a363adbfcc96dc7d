"""Expressions on array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions import ColumnOrName


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside lambda functions, so an expensive
    expression referenced in a lambda would otherwise be recomputed for every element.
    """
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def let(body: str, **bindings: str) -> str:
    """Like ``bind``, for SQL strings: each binding is visible by name to ``body`` and to later bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that predicate pushdown cannot duplicate it in a later filter."""
    return F.explode(F.array(value))


def array_sum(numbers: ColumnOrName) -> Column:
    """Sum a numeric array as a double; return 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def code_set(codes: ColumnOrName) -> Column:
    """Return the sorted distinct non-null elements, treating a null array as empty."""
    return F.sort_array(F.array_distinct(F.array_compact(F.coalesce(codes, F.array()))))


def sorted_union(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the sorted set union of two arrays."""
    return F.sort_array(F.array_union(code_set(left), code_set(right)))


def sorted_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the sorted set difference of ``left`` minus ``right``."""
    return F.array_except(code_set(left), code_set(right))


def rotate(items: ColumnOrName) -> Column:
    """Rotate the array left by one, so zipping with the original pairs each element with its successor."""
    return F.concat(F.slice(items, 2, F.array_size(items)), F.slice(items, 1, 1))
