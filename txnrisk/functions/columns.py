"""Small helpers for composing column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def optimizer_barrier(expr: Column) -> Column:
    """Wrap `expr` in a generator so the optimizer cannot inline it into downstream filters."""
    return explode(array(expr))
