"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check whether all columns are non-null. Unlike `dropna`, NaN is not treated as missing."""
    return all_of(F.col(name).isNotNull() for name in columns)
