"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)
