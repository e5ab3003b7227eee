"""Small helpers for building expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode_outer,
    lit,
    when,
)


def column(name_or_column: Column | str) -> Column:
    return col(name_or_column) if isinstance(name_or_column, str) else name_or_column


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so the optimizer cannot inline it into each downstream use."""
    return explode_outer(array(expr))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def is_true(condition: Column) -> Column:
    """Return the condition with nulls coalesced to false."""
    return coalesce(condition, lit(False))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide, truncating toward zero. The result is exact for 64-bit values and null if the divisor is zero."""
    return when(divisor != 0, call_function("div", dividend, divisor))
