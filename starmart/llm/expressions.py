"""Helpers for array expressions that run in near-linear time in the length of a text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression inside a lambda for every element, and the optimizer may inline
    a column's definition there. Binding the value to a lambda variable avoids both.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array [0, ..., `count` - 1], or an empty array if `count` is not positive."""
    empty_array = F.array().cast("array<int>")
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(empty_array)


def running_sums(values: Column) -> Column:
    """Compute inclusive prefix sums in a logarithmic number of passes over the array."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def scan(array: Column) -> Column:
        num_passes = length(F.bin(size(array)))
        return aggregate(indices(num_passes), array, add_shifted)

    return let(values, scan)
