"""Generic helpers for combining column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return reduce(
        operator.add, (F.when(cond, 1).otherwise(0) for cond in conditions), F.lit(0)
    )


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap a `select` expression so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines an expression into every filter pushed past its projection. Spark
    cannot push such a filter past a generator, and a single-element generator has negligible cost.
    """
    return F.explode(F.array(expr))
