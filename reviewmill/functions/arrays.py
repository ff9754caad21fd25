"""Array column expressions for id sequences and numeric vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    forall,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)


def collect_ordered(position: Column | str, value: Column | str) -> Column:
    """Aggregate a group's non-null values into an array ordered by position."""
    value = col(value) if isinstance(value, str) else value
    entry = when(value.isNotNull(), struct(position, value.alias("value")))
    return sort_array(collect_list(entry))["value"]


def pad_sequence(ids: Column, length: int) -> Column:
    """Return the last ``length`` ids, right-padding shorter sequences with zeros."""
    start = greatest(size(ids) - length, lit(0)) + 1
    return F.slice(concat(ids, array_repeat(lit(0), length)), start, length)


def one_hot(label: Column, num_classes: int) -> Column:
    return array(*((label == index).cast("int") for index in range(num_classes)))


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the maximum value, taking the first on ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def l2_norm(values: Column | str) -> Column:
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))


def is_finite_vector(vector: Column | str, dimensions: int) -> Column:
    """Check that a vector has exactly ``dimensions`` values, none null, NaN or infinite."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce((size(vector) == dimensions) & all_finite, lit(False))


def is_finite_nonzero_vector(vector: Column | str, dimensions: int) -> Column:
    """Check that a vector is finite and nonzero, as required for cosine similarity."""
    return is_finite_vector(vector, dimensions) & exists(vector, lambda x: x != 0)
