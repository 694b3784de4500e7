"""Optimiser barriers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline


def once(value: Column | str) -> Column:
    """Evaluate ``value`` exactly once per row at this point in the query plan.

    Predicate pushdown normally inlines a derived column's expression into the filter. This doubles the
    cost of a regular expression, and below an aggregate it evaluates the expression for every input row.
    Wrapping the value in a generator blocks the pushdown.
    """
    return explode(array(value))


def expand_struct_once(struct: Column) -> Column:
    """Like :func:`once`, but expand a struct into one column per field."""
    return inline(array(struct))
