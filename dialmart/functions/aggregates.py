"""Aggregates with fixed-size buffers, so partial aggregation reduces skew before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialmart.functions.conditions import all_of
from dialmart.functions.numbers import flag
from dialmart.functions.text import is_known


def any_match(condition: Column) -> Column:
    """Return 1 if the condition is true for any row in the group, otherwise 0."""
    return F.max(flag(condition))


def all_known(columns: Sequence[str]) -> Column:
    """Check whether all the given string columns have a known value."""
    return all_of(is_known(F.col(name)) for name in columns)


def first_known(columns: Sequence[str], order_by: Sequence[str]) -> Column:
    """Return a struct of `order_by` and `columns` from the first row with all `columns` known.

    Nulls sort first and ties are broken by the smallest value, so the result is deterministic.
    """
    return F.min(F.when(all_known(columns), F.struct(*order_by, *columns)))
